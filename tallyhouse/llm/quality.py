"""Document quality scoring with a conditional random field (CRF) over lines.

Each line is labelled good or bad based on its own features, those of its two neighbours, and the
surrounding labels. A document's score is the length-weighted mean of its lines' forward-backward
marginals, which is the expected fraction of its text that is good.

Human labels apply to documents, not lines. For training, each line inherits its document's label,
and documents are concatenated in pairs so the model also sees label transitions within a chain.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from tallyhouse.functions.sql import exprs
from tallyhouse.llm.arrays import (
    iter_block_slices,
    byte_lengths,
    lengths_to_offsets,
    pack_bytes,
    unpack_bytes,
)
from tallyhouse.llm.crf import LinearChainCRF, fit_crf
from tallyhouse.llm.line_features import NUM_FEATURES, extract_line_features
from tallyhouse.llm.runtime import (
    BLOCK_BYTES,
    Columns,
    map_blocks,
    prepare_workers,
    store,
)

SAMPLE_DOCUMENTS = 4000
SAMPLE_LINES = 100_000
L2_PENALTY = 3.0

_BINARY_TEXT_EXPR = "binary(ifnull(text, ''))"


def fit_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    *,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_lines: int = SAMPLE_LINES,
    penalty: float = L2_PENALTY,
) -> LinearChainCRF:
    """Fit a CRF on the rows of `docs_df` (`doc_id`, `text`) labelled 0 or 1 in `labels_df` (`doc_id`, `quality`).

    Whole documents are sampled in order of their id hash, up to `sample_documents` and `sample_lines`;
    only their features are collected to the driver. Null ids and labels are ignored, duplicate rows
    count once, and conflicting labels resolve to the minimum. With no labels, every score is 0.5.
    """
    valid_labels_df = (
        labels_df.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(*exprs("int(min(quality)) AS quality"))
    )
    sample_df = store(
        valid_labels_df.join(docs_df.select("doc_id"), "doc_id", "semi")
        .selectExpr("*", "xxhash64(doc_id) AS lot")
        .orderBy("lot")
        .limit(sample_documents)
    )

    def extract_features(block: pa.RecordBatch) -> Columns:
        features, _, offsets = extract_line_features(block["text"].to_pylist())
        return (
            block["lot"],
            block["quality"],
            np.diff(offsets),
            pack_bytes(features.ravel(), offsets * NUM_FEATURES),
        )

    texts_df = docs_df.selectExpr("doc_id", f"{_BINARY_TEXT_EXPR} AS text").join(
        sample_df.hint("broadcast"), "doc_id"
    )
    examples = (
        map_blocks(
            texts_df,
            extract_features,
            "lot long, quality int, lines long, features binary",
        )
        .filter(f"lines <= {sample_lines}")
        .distinct()
        .orderBy("lot", "features")
        .limit(sample_documents)
        .selectExpr("*", "sum(lines) OVER (ORDER BY lot, features) AS lines_so_far")
        .filter(f"lines_so_far <= {sample_lines}")
        .toArrow()
        .sort_by("lines_so_far")
    )
    line_counts = examples["lines"].to_numpy()
    features = (
        unpack_bytes(examples["features"].combine_chunks())[0]
        .view(np.float32)
        .reshape(-1, NUM_FEATURES)
    )
    offsets = lengths_to_offsets(line_counts)
    chain_offsets = np.append(offsets[:-1:2], offsets[-1])
    return fit_crf(
        features,
        np.repeat(examples["quality"].to_numpy(), line_counts),
        offsets,
        chain_offsets,
        penalty,
    )


def score_quality(docs_df: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Return each row's `doc_id`, a `score` from 0 to 1, and `line_scores`, the probability that each line is good.

    The score depends only on the text. A null or empty text is treated as one empty line. Duplicate
    rows and null ids are scored like any other row.
    """

    def compute_scores(block: pa.RecordBatch) -> Columns:
        scores, marginals, offsets = _score_block(block["text"], model)
        return (
            block["doc_id"],
            scores,
            pa.ListArray.from_arrays(offsets.astype(np.int32), marginals),
        )

    texts_df = docs_df.selectExpr(
        "bigint(doc_id) AS doc_id", f"{_BINARY_TEXT_EXPR} AS text"
    )
    return map_blocks(
        texts_df, compute_scores, "doc_id long, score double, line_scores array<double>"
    )


def filter_by_quality_score(
    docs_df: DataFrame, model: LinearChainCRF, min_score: float
) -> DataFrame:
    """Return the rows of `docs_df` that score at least `min_score`. Preserves all columns and does not shuffle."""
    prepare_workers(docs_df.sparkSession)
    return docs_df.filter(_build_score_column(model) >= min_score)


def _build_score_column(model: LinearChainCRF) -> Column:
    @arrow_udf("double")
    def quality_score(texts: pa.Array) -> pa.Array:
        scores = [
            _score_block(texts[block], model)[0]
            for block in iter_block_slices(byte_lengths(texts), BLOCK_BYTES)
        ]
        return pa.array(np.concatenate([[], *scores]))

    return quality_score(expr(_BINARY_TEXT_EXPR))


def _score_block(
    texts: pa.Array, model: LinearChainCRF
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    features, lengths, offsets = extract_line_features(texts.to_pylist())
    marginals = model.marginals(features, offsets)
    weights = lengths.astype(float)
    scores = np.add.reduceat(marginals * weights, offsets[:-1]) / np.add.reduceat(
        weights, offsets[:-1]
    )
    return scores.clip(0, 1), marginals, offsets
