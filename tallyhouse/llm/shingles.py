"""Build word shingle sets and count how many of each document's shingles occur elsewhere in the corpus.

Shingles are represented by 64-bit hashes. For documents of 1,000 words each, a collision between
different shingles occurs in about one in 10^13 document pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tallyhouse.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    lengths_to_segment_ids,
    pack_lists,
)
from tallyhouse.llm.runtime import Columns, map_blocks, get_shuffle_partitions

# Target bytes of input text per hash bucket when counting shared shingles.
BUCKET_TEXT_BYTES = 8 << 20
# Counts are much smaller than shingles, so they are aggregated in fewer partitions.
BUCKETS_PER_PARTITION = 8
COUNT_BUFFER_BYTES = 32 << 20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_COUNTS_ARROW_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "n_shingles": pa.int64(), "n_shared": pa.int64()}
)
_COUNTS_SCHEMA = "doc_id long, n_shingles long, n_shared long"


def hash_shingles(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct hashes of the `width`-word shingles in `text`.

    Text shorter than `width` words produces one shingle, or none if it has no words.
    Words are split on ASCII whitespace, and only A-Z are lowercased.
    """
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    width = min(width, len(word_hashes))
    hashes = word_hashes[: len(word_hashes) - width + 1]
    for offset in range(1, width):
        hashes = (hashes ^ hashes >> 29) * _HASH_MULTIPLIER + word_hashes[
            offset : offset + len(hashes)
        ]
    hashes = np.sort(hashes)
    return hashes[run_start_mask(hashes)]


def build_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Return `doc_id`, `size`, `shingles` and the set's `digest` for each row of `texts` (`doc_id`, binary `text`)."""

    def shingle_block(block: pa.RecordBatch) -> Columns:
        shingle_sets = [
            hash_shingles(text, width) for text in block["text"].to_pylist()
        ]
        sizes = list(map(len, shingle_sets))
        shingles = pack_lists(
            np.concatenate(shingle_sets).view(np.int64), lengths_to_offsets(sizes)
        )
        return (
            block["doc_id"],
            sizes,
            shingles,
            list(map(xxh3_128_digest, shingle_sets)),
        )

    return map_blocks(
        texts,
        shingle_block,
        "doc_id long, size long, shingles array<long>, digest binary",
    )


def count_shared_shingles(
    texts: DataFrame, width: int, bucket_text_bytes: int = BUCKET_TEXT_BYTES
) -> DataFrame:
    """Return each document's `n_shingles` and `n_shared`, an upper bound on how many also occur in another row.

    This is the only step that processes every shingle in the corpus, so it minimizes shuffle size.
    Shingles are packed into one array per input block and hash bucket, keeping only the 32 bits not
    used for bucketing. Collisions on those bits can only raise the bound. Shingles are deduplicated
    within each block, so common phrases do not become hot keys. Counts are also shuffled as arrays.
    """
    target_buckets = max(
        1,
        ceil(
            (texts.selectExpr("sum(octet_length(text))").first()[0] or 0)
            / bucket_text_bytes
        ),
    )
    # Buckets are large and evenly sized, so assign them round-robin; hash partitioning would skew the tasks.
    n_tasks = min(target_buckets, get_shuffle_partitions(texts.sparkSession))
    n_buckets = n_tasks * round(target_buckets / n_tasks)
    n_partitions = ceil(n_buckets / BUCKETS_PER_PARTITION)
    counts_field = f"tallies array<struct<{_COUNTS_SCHEMA}>>"
    schema = f"bucket int, keys array<int>, owners array<long>, {counts_field}"

    def count_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _partition_counts(counts, n_partitions)
            for counts in _coalesce_batches(_count_shared_in_bucket(batches))
        )

    return (
        map_blocks(
            texts,
            lambda block: _bucket_block_shingles(block, width, n_buckets),
            schema,
            bucket_text_bytes,
        )
        .repartitionById(n_tasks, "bucket")
        .groupBy("bucket")
        .applyInArrow(count_bucket, f"part long, {counts_field}")
        .groupBy("part")
        .applyInArrow(_add_up, _COUNTS_SCHEMA)
    )


def _bucket_block_shingles(
    block: pa.RecordBatch, width: int, n_buckets: int
) -> Columns:
    """Bucket a block's distinct shingles. In-block duplicates are counted here and emitted with a null owner."""
    shingle_sets = [hash_shingles(text, width) for text in block["text"].to_pylist()]
    ids = block["doc_id"].to_numpy()
    sizes = list(map(len, shingle_sets))
    hashes = np.concatenate(shingle_sets)
    doc_indices, (is_first, is_duplicate) = lengths_to_segment_ids(
        sizes
    ), _distinct_and_duplicate_masks(hashes)
    counts = pa.record_batch(
        [ids, sizes, np.bincount(doc_indices[is_duplicate], minlength=len(ids))],
        schema=_COUNTS_ARROW_SCHEMA,
    )

    indices = np.flatnonzero(is_first)
    sort_keys = np.sort(
        ((hashes[indices] >> 32) * np.uint64(n_buckets) >> 32).astype(np.int64) << 32
        | indices
    )
    bucket_ids = sort_keys >> 32
    indices = sort_keys & 0xFFFFFFFF
    starts = np.flatnonzero(run_start_mask(bucket_ids))
    # Append a row with no shingles to hold the block's local counts.
    offsets = np.append(starts, [len(indices), len(indices)])
    return (
        np.append(bucket_ids[starts], xxh3_64_intdigest(ids.tobytes()) % n_buckets),
        pack_lists(hashes[indices].astype(np.uint32).view(np.int32), offsets),
        pack_lists(
            pa.array(ids[doc_indices[indices]], mask=is_duplicate[indices]), offsets
        ),
        pack_lists(
            counts.to_struct_array(),
            np.append(np.zeros(len(starts) + 1, int), len(ids)),
        ),
    )


def _count_shared_in_bucket(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count shingles shared across blocks, per document. Only distinct shingles are kept in memory."""
    keys = np.zeros(0, np.int32)
    doc_ids = np.zeros(0, np.int64)
    is_uncounted = np.zeros(0, bool)
    for batch in _coalesce_batches(batches):
        yield pa.RecordBatch.from_struct_array(batch["tallies"].flatten())
        batch_doc_ids = batch["owners"].flatten()
        keys = np.append(keys, batch["keys"].flatten().to_numpy())
        doc_ids = np.append(doc_ids, batch_doc_ids.fill_null(0).to_numpy())
        is_uncounted = np.append(is_uncounted, batch_doc_ids.is_valid().to_numpy(False))
        is_first, is_duplicate = _distinct_and_duplicate_masks(keys)
        ids, n_shared = np.unique(
            doc_ids[is_duplicate & is_uncounted], return_counts=True
        )
        yield pa.record_batch(
            [ids, np.zeros_like(ids), n_shared], schema=_COUNTS_ARROW_SCHEMA
        )
        keys = keys[is_first]
        doc_ids = doc_ids[is_first]
        is_uncounted = (is_uncounted & ~is_duplicate)[is_first]


def _partition_counts(counts: pa.RecordBatch, n_partitions: int) -> pa.RecordBatch:
    """Hash-partition counts by `doc_id` and pack them into one row per partition."""
    partition_ids = (
        (counts["doc_id"].to_numpy().view(np.uint64) * _HASH_MULTIPLIER >> 32)
        % n_partitions
    ).astype(np.int64)
    order = np.argsort(partition_ids, kind="stable")
    starts = np.flatnonzero(run_start_mask(partition_ids[order]))
    packed_counts = pack_lists(
        counts.take(order).to_struct_array(), np.append(starts, len(order))
    )
    return pa.record_batch(
        {"part": partition_ids[order][starts], "tallies": packed_counts}
    )


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = _COUNTS_ARROW_SCHEMA.empty_table()
    for batch in _coalesce_batches(batches):
        counts = pa.concat_tables(
            [totals, pa.Table.from_struct_array(batch["tallies"].flatten())]
        )
        totals = counts.group_by("doc_id", use_threads=False).aggregate(
            [("n_shingles", "max"), ("n_shared", "sum")]
        )
        totals = totals.rename_columns(_COUNTS_ARROW_SCHEMA.names)
    yield from totals.to_batches()


def _distinct_and_duplicate_masks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: one occurrence of each distinct value, and all occurrences of duplicated values."""
    order = np.argsort(values)
    is_run_start = run_start_mask(values[order])
    is_first = np.empty_like(is_run_start)
    is_duplicate = np.empty_like(is_run_start)
    is_first[order], is_duplicate[order] = is_run_start, ~(
        is_run_start & np.roll(is_run_start, -1)
    )
    return is_first, is_duplicate


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending, pending_bytes = [], 0
    for batch in batches:
        pending.append(batch)
        pending_bytes += batch.nbytes
        if pending_bytes >= COUNT_BUFFER_BYTES:
            yield pa.concat_batches(pending)
            pending, pending_bytes = [], 0
    if pending:
        yield pa.concat_batches(pending)
