"""Scan the posting lists of a similarity join without materializing their candidate pairs.

Near-duplicates share most of their posting lists, so each list is assigned to one of its sets, the
*pivot*. All lists of a pivot form a *neighbourhood* and are scanned together, which shuffles a set
once per neighbourhood instead of once per candidate. Large neighbourhoods are split into blocks,
and a task holds at most two blocks (a *tile*) in memory at a time.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.functions.sql import exprs
from tallyhouse.llm.arrays import lengths_to_offsets, unpack_lists
from tallyhouse.llm.runtime import Columns, map_batches, get_shuffle_partitions, store
from tallyhouse.operators.skew import broadcast_if_small

BLOCK_SHINGLES = 200_000
# Fixed per-set cost added to the shingle count when sizing blocks; this caps the number of tiny sets per block.
SET_OVERHEAD = 200
ROWS_PER_BATCH = 10_000


class TileMember(NamedTuple):
    """A set in a tile, with the posting lists it probes for smaller sets (`scans`) and is indexed in (`listed`)."""

    set_id: int
    size: int
    side: int
    shingles: np.ndarray
    scans: np.ndarray
    listed: np.ndarray


def build_neighbourhoods(sets_df: DataFrame, postings_df: DataFrame) -> DataFrame:
    """Return one row per set and `pivot`, with the pivot's signatures that the set probes or is indexed under.

    `postings_df` has `set_id`, `signature`, `scans`, `listed` and the set's `centrality`. The most
    central set of a posting list becomes its pivot, because it is the most likely to match the others.
    """
    pivots_df = store(
        postings_df.groupBy("signature")
        .agg(
            *exprs(
                "max_by(set_id, struct(centrality, ~set_id)) AS pivot",
                "count(*) > 1 AND any(scans) AND any(listed) AS has_candidates",
            )
        )
        .filter("has_candidates")
        .select("signature", "pivot")
    )
    agg_exprs = (
        f"collect_list(signature) FILTER (WHERE {flag}) AS {flag}"
        for flag in ("scans", "listed")
    )
    return store(
        postings_df.join(pivots_df, "signature")
        .repartition("set_id")
        .groupBy("set_id", "pivot")
        .agg(*exprs(*agg_exprs))
        .join(sets_df.select("set_id", "size", "shingles"), "set_id")
    )


def find_similar_pairs(
    members_df: DataFrame, threshold: Fraction, block_shingles: int
) -> DataFrame:
    """Return each similar pair of sets once (`set_id` < `other_id`), with its `intersection` and `union` sizes."""

    def iter_pairs(tile: list[TileMember], _pivot: int) -> Iterator[tuple]:
        for left, right, overlap in scan_tile(
            tile, threshold, two_sided=True, skip_connected=False
        )[0]:
            if left.set_id != right.set_id:
                yield *sorted(
                    (left.set_id, right.set_id)
                ), overlap, left.size + right.size - overlap

    schema = "set_id long, other_id long, intersection long, union long"
    return _scan_tiles(
        _build_two_sided_tiles(members_df, members_df, block_shingles),
        iter_pairs,
        schema,
    ).distinct()


def find_spanning_edges(
    members_df: DataFrame, threshold: Fraction, block_shingles: int
) -> DataFrame:
    """Return edges that give the same connected components as the full similarity graph.

    The work is linear in the size of a near-duplicate group. Each block is first scanned on its own,
    along with its pivot. Sets that connect to the pivot already share a component and need no
    comparison with each other. Only the remaining sets are compared with the other blocks.
    """

    def make_star_edge_fn(
        two_sided: bool,
    ) -> Callable[[list[TileMember], int], Iterator[tuple]]:
        def iter_edges(tile: list[TileMember], pivot: int) -> Iterator[tuple]:
            for component in scan_tile(tile, threshold, two_sided, skip_connected=True)[
                1
            ]:
                centre = pivot if pivot in component else min(component)
                yield from ((pivot, set_id, centre) for set_id in component - {centre})

        return iter_edges

    schema = "pivot long, set_id long, centre long"
    large_pivots_df = broadcast_if_small(
        store(_count_blocks(members_df, block_shingles, "blocks").filter("blocks > 1"))
    )
    block_ids_expr = "IF(set_id = pivot, sequence(0, blocks - 1), array(pmod(xxhash64(set_id), blocks)))"
    tiles_df = members_df.join(large_pivots_df, "pivot", "left").selectExpr(
        "*",
        f"explode(IF(blocks IS NULL, array(0L), {block_ids_expr})) AS tile",
        "0 AS side",
    )
    intra_block_df = store(
        _scan_tiles(tiles_df, make_star_edge_fn(two_sided=False), schema)
    )

    multi_block_df = members_df.filter("set_id != pivot").join(
        large_pivots_df, "pivot", "semi"
    )
    unmatched_df = store(
        multi_block_df.join(
            intra_block_df.filter("centre = pivot"), ["pivot", "set_id"], "anti"
        )
    )
    if unmatched_df.isEmpty():
        return intra_block_df.drop("pivot")
    cross_block_df = _scan_tiles(
        _build_two_sided_tiles(unmatched_df, multi_block_df, block_shingles),
        make_star_edge_fn(two_sided=True),
        schema,
    )
    return intra_block_df.union(cross_block_df).drop("pivot")


def scan_tile(
    tile: list[TileMember], threshold: Fraction, two_sided: bool, skip_connected: bool
) -> tuple[list[tuple[TileMember, TileMember, int]], list[set[int]]]:
    """Return the similar pairs in a tile, with their overlap, and the connected components as sets of ids.

    `tile` must be sorted by ascending size. Each set probes its posting lists for earlier sets, verifies
    those candidates, and is then added to the index. Posting lists, components and shingle sets are
    bitmaps stored as Python integers.
    """
    bitmaps, (numerator, denominator) = (
        _build_bitmaps([member.shingles for member in tile]),
        threshold.as_integer_ratio(),
    )
    postings: tuple[dict[int, int], ...] = defaultdict(int), defaultdict(int)
    pairs = []
    parents = list(range(len(tile)))
    components = {}
    for idx, member in enumerate(tile):
        candidates, component, probe_postings = (
            0,
            1 << idx,
            postings[member.side ^ two_sided],
        )
        for signature in member.scans.tolist():
            candidates |= probe_postings.get(signature, 0)
        while candidates:
            other_idx = candidates.bit_length() - 1
            candidates ^= 1 << other_idx
            if denominator * tile[other_idx].size < numerator * member.size:
                break
            overlap = (bitmaps[idx] & bitmaps[other_idx]).bit_count()
            if denominator * overlap >= numerator * (
                member.size + tile[other_idx].size - overlap
            ):
                pairs.append((member, tile[other_idx], overlap))
                while other_idx != idx:
                    component |= components.pop(other_idx, 0)
                    parents[other_idx], other_idx = idx, parents[other_idx]
                if skip_connected:
                    candidates &= ~component
        components[idx] = component
        for signature in member.listed.tolist():
            postings[member.side][signature] |= 1 << idx
    return pairs, [
        {tile[idx].set_id for idx in _iter_set_bits(component)}
        for component in components.values()
    ]


def _count_blocks(
    members_df: DataFrame, block_shingles: int, output_col: str
) -> DataFrame:
    num_blocks_expr = (
        f"least(count(*), ceil(sum(size + {SET_OVERHEAD}) / {block_shingles}))"
    )
    return members_df.groupBy("pivot").agg(*exprs(f"{num_blocks_expr} AS {output_col}"))


def _build_two_sided_tiles(
    left_df: DataFrame, right_df: DataFrame, block_shingles: int
) -> DataFrame:
    """Pair every block of `left_df` with every block of `right_df` in the same neighbourhood."""
    block_counts_df = _count_blocks(left_df, block_shingles, "height").join(
        _count_blocks(right_df, block_shingles, "width"), "pivot"
    )
    grids_df = broadcast_if_small(store(block_counts_df))
    row_tiles_expr = "transform(sequence(0, width - 1), other -> pmod(xxhash64(set_id), height) * width + other)"
    col_tiles_expr = "transform(sequence(0, height - 1), other -> other * width + pmod(xxhash64(set_id), width))"
    return (
        left_df.join(grids_df, "pivot")
        .selectExpr("*", f"explode({row_tiles_expr}) AS tile", "0 AS side")
        .unionByName(
            right_df.join(grids_df, "pivot").selectExpr(
                "*", f"explode({col_tiles_expr}) AS tile", "1 AS side"
            )
        )
    )


def _scan_tiles(
    df: DataFrame, func: Callable[[list[TileMember], int], Iterable[tuple]], schema: str
) -> DataFrame:
    def iter_members(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[tuple[int, int], TileMember]]:
        pivots, tiles, *scalars = (
            column.to_numpy().tolist() for column in batch.columns[:5]
        )
        arrays = (
            np.split(values, offsets[1:-1])
            for values, offsets in map(unpack_lists, batch.columns[5:])
        )
        return zip(zip(pivots, tiles), map(TileMember, *scalars, *arrays))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        tiles = groupby(
            (row for batch in batches for row in iter_members(batch)), itemgetter(0)
        )
        edges = (
            edge
            for (pivot, _), tile in tiles
            for edge in func([member for _, member in tile], pivot)
        )
        return (list(zip(*edge_batch)) for edge_batch in batched(edges, ROWS_PER_BATCH))

    sorted_df = (
        df.select("pivot", "tile", *TileMember._fields)
        .repartition(get_shuffle_partitions(df.sparkSession), "pivot", "tile")
        .sortWithinPartitions("pivot", "tile", "size", "set_id")
    )
    return map_batches(sorted_df, scan_partition, schema)


def _build_bitmaps(shingle_sets: list[np.ndarray]) -> list[int]:
    """Encode each set as a bitmap over the shingles that occur in at least two sets."""
    _, codes, counts = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    bit_positions = np.where(counts > 1, np.cumsum(counts > 1), 0)
    bitmaps, width = [], bit_positions.max() + 1
    for set_bits in np.split(
        bit_positions[codes], lengths_to_offsets(list(map(len, shingle_sets)))[1:-1]
    ):
        present = np.zeros(width, bool)
        present[set_bits] = True
        bitmaps.append(int.from_bytes(np.packbits(present[1:]).tobytes()))
    return bitmaps


def _iter_set_bits(bitmap: int) -> Iterator[int]:
    while bitmap:
        yield (position := bitmap.bit_length() - 1)
        bitmap ^= 1 << position
