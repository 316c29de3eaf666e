"""Pack documents into training sequences that each match a target source mixture.

The documents of a source form a *queue* in seeded random order. Deficit round-robin (`round_robin`)
determines how many tokens each queue contributes to each sequence, and a document is split wherever
its queue's allocation ends. Every sequence except the last is full.

Texts are tokenized once. A prefix sum over slices of the queues then gives each document its token
offset, so a source that dominates the corpus does not cause skew, and the result does not depend
on the input partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.functions.sql import exprs, quote
from tallyhouse.llm.arrays import (
    iter_block_slices,
    byte_lengths,
    run_start_mask,
    lengths_to_offsets,
    lengths_to_segment_ids,
    pack_bytes,
    pack_lists,
    concat_ranges,
    unpack_bytes,
)
from tallyhouse.llm.byte_pairs import load_encoder
from tallyhouse.llm.round_robin import DeficitRoundRobin
from tallyhouse.llm.runtime import (
    BLOCK_BYTES,
    VALID_UTF8_TEXT,
    Columns,
    map_batches,
    map_blocks,
    get_shuffle_partitions,
    store,
)
from tallyhouse.operators.scan import RunningSum, with_sliced_running_aggregates
from tallyhouse.operators.skew import SkewedGroups

MAX_DEDICATED_QUEUES = 64
TEXT_BLOCK_BYTES = 2 << 20

_ENCODED_SCHEMA = "doc_id long, source string, doc_tokens long, ids binary"
_CHUNKS_SCHEMA = """doc_id long, source string, start long, length long, doc_tokens long, sequence_id long, offset long,
    deficit double, ids binary"""


def pack_documents(
    docs_df: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    length: int = 2048,
    targets: Mapping[str | None, float] | None = None,
    own_queues: int = MAX_DEDICATED_QUEUES,
    seed: int = 0,
) -> DataFrame:
    """Tokenize each row of `docs_df` (`doc_id`, `text`, `source`), append `end_id`, and split it into sequence chunks.

    A null or empty text yields only `end_id`. Duplicate rows and null ids are packed like any other row.

    Args:
        targets: a positive weight per source. The None key covers all unlisted sources and the null source.
            When a source is exhausted, the rest keep their relative proportions. By default every sequence
            matches the mixture of the whole corpus, so no source is exhausted early.
        own_queues: without targets, how many of the largest sources get a dedicated queue; the rest share one.
        seed: random seed for the document order within a queue.

    Returns:
        One row per chunk: `doc_id`, `source`, its `start` and `length` within the document's `doc_tokens`,
        its `sequence_id` and `offset` in that sequence, the `deficit` its queue carries into the next
        sequence, and its token `ids` as little-endian unsigned 32-bit integers.
    """
    if length < 1 or not all(weight > 0 for weight in (targets or {}).values()):
        raise ValueError("the length and all targets must be positive")
    id_type = np.promote_types(
        load_encoder(tokenizer_path).id_type, np.min_scalar_type(end_id)
    )

    def tokenize_block(block: pa.RecordBatch) -> Columns:
        ids, offsets = load_encoder(tokenizer_path).encode(block["text"])
        ids = np.insert(ids.astype(id_type), offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        return (
            block["doc_id"],
            block["source"],
            np.diff(offsets),
            pack_bytes(ids, offsets),
        )

    texts_df = docs_df.selectExpr(
        "bigint(doc_id) AS doc_id",
        "make_valid_utf8(source) AS source",
        f"{VALID_UTF8_TEXT} AS text",
    )
    encoded_df = store(
        map_blocks(texts_df, tokenize_block, _ENCODED_SCHEMA, TEXT_BLOCK_BYTES)
    )
    sources = (
        _get_largest_sources(encoded_df, own_queues)
        if targets is None
        else sorted(set(targets) - {None})
    )
    # Queue 0 is shared by all sources without a dedicated queue.
    queue_expr = f"int(ifnull(array_position(CAST(array({', '.join(map(quote, sources))}) AS array<string>), source), 0))"
    queued_df = encoded_df.selectExpr(
        "*", f"{queue_expr} AS queue", f"xxhash64({seed}L, doc_id, doc_tokens) AS lot"
    )
    scheduler = _plan_rounds(queued_df, [None, *sources], targets, length)

    slices = SkewedGroups(
        "true",
        f"shiftright(lot, {64 - (4 * get_shuffle_partitions(docs_df.sparkSession)).bit_length()})",
    )
    positioned_df = with_sliced_running_aggregates(
        queued_df,
        ["queue"],
        ["lot", "doc_id", "source", "ids"],
        slices,
        end=RunningSum("doc_tokens"),
    )

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            queue_ids = batch["queue"].to_numpy()
            for queue_id in np.unique(queue_ids).tolist():
                queue_docs = batch.filter(queue_ids == queue_id)
                for block in iter_block_slices(
                    byte_lengths(queue_docs["ids"]), BLOCK_BYTES
                ):
                    yield _split_into_chunks(
                        queue_docs[block], queue_id, scheduler, id_type
                    )

    return map_batches(positioned_df.drop("lot"), iter_chunks, _CHUNKS_SCHEMA)


def assemble_sequences(
    chunks_df: DataFrame, *, pad_id: int, length: int = 2048
) -> DataFrame:
    """Concatenate chunks into sequences with `sequence_id`, `n_tokens`, the chunk `offsets` and `input_ids`.

    A short sequence is padded to `length`, unless its own length is a power of two.
    """
    grouped_df = (
        chunks_df.groupBy("sequence_id")
        .agg(*exprs("sort_array(collect_list(struct(offset, ids))) AS pieces"))
        .selectExpr("sequence_id", "pieces.offset AS offsets", "pieces.ids AS ids")
    )

    def unpack_batch(batch: pa.RecordBatch) -> Columns:
        data, byte_offsets = unpack_bytes(batch["ids"].flatten())
        seq_offsets = (
            byte_offsets[lengths_to_offsets(batch["ids"].value_lengths().to_numpy())]
            // 4
        )
        return (
            batch["sequence_id"],
            np.diff(seq_offsets),
            batch["offsets"],
            pack_lists(data.view("<i4"), seq_offsets),
        )

    schema = "sequence_id long, n_tokens long, offsets array<long>, ids array<int>"
    padding_expr = f"array_repeat({pad_id}, IF(bit_count(n_tokens) = 1, 0, int({length} - n_tokens)))"
    sequences_df = map_batches(
        grouped_df, lambda batches: map(unpack_batch, batches), schema
    )
    return sequences_df.selectExpr(
        "* EXCEPT (ids)", f"concat(ids, {padding_expr}) AS input_ids"
    )


def _get_largest_sources(encoded_df: DataFrame, limit: int) -> list[str]:
    sizes_df = (
        encoded_df.filter("source IS NOT NULL")
        .groupBy("source")
        .agg(*exprs("sum(doc_tokens) AS tokens"))
    )
    return sorted(
        row.source
        for row in sizes_df.orderBy(["tokens", "source"], ascending=[False, True]).take(
            limit
        )
    )


def _plan_rounds(
    queued_df: DataFrame,
    sources: list[str | None],
    targets: Mapping[str | None, float] | None,
    length: int,
) -> DeficitRoundRobin:
    tokens_by_queue = dict(queued_df.groupBy("queue").sum("doc_tokens").collect())
    totals = [tokens_by_queue.get(queue_id, 0) for queue_id in range(len(sources))]
    if targets is not None and totals[0] and None not in targets:
        raise ValueError(
            "some documents have a source without a target; give them one under None"
        )
    return DeficitRoundRobin(
        totals,
        totals if targets is None else [targets.get(source, 0) for source in sources],
        length,
    )


def _split_into_chunks(
    docs: pa.RecordBatch, queue_id: int, scheduler: DeficitRoundRobin, id_type: np.dtype
) -> Columns:
    """Split documents from one queue at sequence boundaries. Column `end` is each one's end offset in the queue."""
    sizes = docs["doc_tokens"].to_numpy()
    ends = docs["end"].to_numpy()
    starts = ends - sizes
    first_windows, last_windows = np.split(
        scheduler.window_of(queue_id, np.append(starts, ends - 1)), 2
    )
    max_chunks = np.minimum(last_windows - first_windows + 1, sizes)
    doc_idx = lengths_to_segment_ids(max_chunks)
    chunk_idx = concat_ranges(0, max_chunks)
    windows = first_windows[doc_idx] + chunk_idx
    # A queue whose quantum is below one token skips windows, so look up each token's window individually.
    is_sparse = (last_windows - first_windows >= sizes)[doc_idx]
    windows[is_sparse] = scheduler.window_of(
        queue_id, (starts[doc_idx] + chunk_idx)[is_sparse]
    )

    start_state = scheduler.state(queue_id, windows)
    end_state = scheduler.state(queue_id, windows + 1)
    chunk_starts = np.maximum(start_state.sent, starts[doc_idx])
    chunk_ends = np.minimum(end_state.sent, ends[doc_idx])
    offsets = (
        end_state.sent_before
        - start_state.sent_before
        + chunk_starts
        - start_state.sent
    )
    is_valid = (chunk_ends > chunk_starts) & (
        run_start_mask(doc_idx) | run_start_mask(windows)
    )
    doc_idx = doc_idx[is_valid]
    lengths = (chunk_ends - chunk_starts)[is_valid]
    ids = pack_bytes(
        unpack_bytes(docs["ids"])[0].view(id_type).astype("<u4"),
        lengths_to_offsets(lengths),
    )
    doc_cols = docs.select(["doc_id", "source"]).take(doc_idx).columns
    sequence_cols = windows[is_valid], offsets[is_valid], end_state.deficit[is_valid]
    return (
        *doc_cols,
        chunk_starts[is_valid] - starts[doc_idx],
        lengths,
        sizes[doc_idx],
        *sequence_cols,
        ids,
    )
