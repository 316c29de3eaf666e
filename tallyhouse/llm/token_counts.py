"""Count tokens without materializing token ids.

Words repeat across a corpus, and a byte-level tokenizer encodes each pre-token independently. Piece
counts are therefore computed once per distinct pre-token, joined to per-document frequencies, and
summed. The most frequent pre-tokens, which are also the hot keys, use a size-limited broadcast join
and are aggregated before any shuffle. Only rare pre-tokens go through a shuffle join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.functions.sql import exprs
from tallyhouse.llm.arrays import lengths_to_segment_ids
from tallyhouse.llm.byte_pairs import load_encoder
from tallyhouse.llm.runtime import (
    VALID_UTF8_TEXT,
    Columns,
    map_batches,
    map_blocks,
    store,
)

MAX_BROADCAST_PRE_TOKENS = 250_000
MAX_BROADCAST_PRE_TOKEN_BYTES = 64

# The hash only needs to distinguish texts that share a doc_id.
_DOCUMENT_KEY = ("doc_id", "text_hash")


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    broadcast_pre_tokens: int = MAX_BROADCAST_PRE_TOKENS,
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `n_tokens` and `n_rows` for each document in `docs` (`doc_id`, `text`).

    No special tokens are added, and a special token in the text counts as one token. Null or empty
    text has no tokens. Duplicate rows are counted once, with the number of occurrences in `n_rows`.
    Different texts with the same id (including null) produce separate rows.
    """
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", f"{VALID_UTF8_TEXT} AS text")
    vocabulary = store(count_pieces(texts, tokenizer_path))
    # Each document gets one row for all its frequent pre-tokens, plus one row per rare pre-token.
    partial_counts = store(
        count_pre_tokens(texts, tokenizer_path)
        .join(
            _get_top_pre_tokens(vocabulary, broadcast_pre_tokens).hint("broadcast"),
            "pre_token",
            "left",
        )
        .groupBy(*exprs(*_DOCUMENT_KEY, "IF(pieces IS NULL, pre_token, NULL) AS rare"))
        .agg(
            *exprs(
                "sum(uses * ifnull(pieces, 1)) AS factor",
                "sum(uses * ifnull(octet_length(pre_token), 0)) AS n_bytes",
                "count_if(pre_token IS NULL) AS n_rows",
            )
        )
        .withColumnRenamed("rare", "pre_token")
    )
    common_cols = (*_DOCUMENT_KEY, "n_rows", "n_bytes")
    per_row_aggs = (
        f"sum({name}) div sum(n_rows) AS {name}" for name in ("n_bytes", "n_tokens")
    )
    return (
        partial_counts.filter("pre_token IS NULL")
        .selectExpr(*common_cols, "factor AS n_tokens")
        .unionByName(
            partial_counts.join(vocabulary, "pre_token").selectExpr(
                *common_cols, "factor * pieces AS n_tokens"
            )
        )
        .groupBy(*_DOCUMENT_KEY)
        .agg(*exprs(*per_row_aggs, "sum(n_rows) AS n_rows"))
        .drop("text_hash")
    )


def count_pieces(texts: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each distinct `pre_token` with its corpus frequency (`total_uses`) and number of `pieces`."""

    def count_block_pre_tokens(block: pa.RecordBatch) -> Columns:
        pre_tokens, _ = load_encoder(tokenizer_path).pre_tokenize(block["text"])
        return pre_tokens.dictionary, np.bincount(pre_tokens.indices.to_numpy())

    def add_piece_counts(batch: pa.RecordBatch) -> Columns:
        return *batch.columns, list(
            map(
                load_encoder(tokenizer_path).count_pieces,
                batch["pre_token"].to_numpy(False),
            )
        )

    block_counts = map_blocks(
        texts.select("text"), count_block_pre_tokens, "pre_token binary, uses long"
    )
    totals = block_counts.groupBy("pre_token").agg(*exprs("sum(uses) AS total_uses"))
    return map_batches(
        totals,
        lambda batches: map(add_piece_counts, batches),
        "pre_token binary, total_uses long, pieces int",
    )


def count_pre_tokens(texts: DataFrame, tokenizer_path: str) -> DataFrame:
    """Count the occurrences (`uses`) of each `pre_token` per text (`doc_id`, `text_hash`).

    Each input row also produces one sentinel row with a null `pre_token`.
    """

    def count_frequencies(block: pa.RecordBatch) -> Columns:
        pre_tokens, offsets = load_encoder(tokenizer_path).pre_tokenize(block["text"])
        lengths = np.diff(offsets)
        pairs, counts = np.unique(
            lengths_to_segment_ids(lengths) << 32 | pre_tokens.indices.to_numpy(),
            return_counts=True,
        )
        pairs = np.append(pairs, np.arange(len(lengths)) << 32)
        counts = np.append(counts, np.zeros_like(lengths))
        pre_token_values = pre_tokens.dictionary.take(
            pa.array(pairs & 0xFFFFFFFF, mask=counts == 0)
        )
        return (
            *block.select(_DOCUMENT_KEY).take(pairs >> 32).columns,
            pre_token_values,
            counts,
        )

    hashed = texts.selectExpr("*", "xxhash64(text) AS text_hash")
    return map_blocks(
        hashed,
        count_frequencies,
        "doc_id long, text_hash long, pre_token binary, uses long",
    )


def _get_top_pre_tokens(vocabulary: DataFrame, limit: int) -> DataFrame:
    """Return up to `limit` of the most frequent short pre-tokens.

    The frequency cutoff comes from a histogram, so only a few hundred rows are collected.
    """
    candidates = vocabulary.filter(
        f"octet_length(pre_token) <= {MAX_BROADCAST_PRE_TOKEN_BYTES}"
    )
    binned = candidates.selectExpr(
        "pre_token", "pieces", "int(8 * log2(total_uses)) AS level"
    )
    cumulative_count = 0
    for level, n_pre_tokens in sorted(
        binned.groupBy("level").count().collect(), reverse=True
    ):
        cumulative_count += n_pre_tokens
        if cumulative_count > limit:
            return binned.filter(f"level > {level}").drop("level")
    return binned.drop("level")
