"""Mitigate data skew in joins and in groups that must be processed in order."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any, NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.sql import double
from tallyhouse.sources.scratch import estimate_input_bytes, materialize

GROUP_ROWS_SETTING = "spark.tallyhouse.groupRows"
DEFAULT_GROUP_ROWS = 100_000
BROADCAST_BYTES_SETTING = "spark.tallyhouse.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20

# Typical on-disk row size, used to decide from file sizes whether a DataFrame is worth materializing.
ROW_BYTES = 50
# Expected number of sampled rows for a group exactly at the row limit.
SAMPLED_ROWS = 64
# Slices are a fraction of the row limit, so that tasks stay balanced when several slices share a partition.
SLICES_PER_LIMIT = 4

_stats_cache: WeakKeyDictionary[DataFrame, dict[object, Any]] = WeakKeyDictionary()


class SkewedGroups(NamedTuple):
    """SQL expressions for whether a row's group is skewed and, if so, which slice the row belongs to.

    If `cuts` holds slice boundaries, `slice_number` may reference them as the sorted array `_cuts`.
    """

    is_hot: str
    slice_number: str
    cuts: DataFrame | None = None

    def with_slice(self, df: DataFrame) -> DataFrame:
        """Add the `_slice` column, which is 0 for rows outside the skewed groups."""
        if self.cuts is not None:
            df = df.withColumn(
                "_cuts",
                self.cuts.selectExpr("sort_array(collect_list(struct(*)))").scalar(),
            )
        return df.selectExpr(
            "*", f"IF({self.is_hot}, {self.slice_number}, 0) AS _slice"
        ).drop("_cuts")


def is_small(df: DataFrame) -> bool:
    """Return whether `df` has too few rows for any group to be skewed. The count is cached per DataFrame."""
    return _get_cached_stat(df, "rows", df.count) <= _get_group_row_limit(
        df.sparkSession
    )


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize `df`, unless its input is so small that recomputing it is cheaper than writing it."""
    return (
        df
        if estimate_input_bytes(df) <= _get_group_row_limit(df.sparkSession) * ROW_BYTES
        else materialize(df)
    )


def prepare_lookup(aggregated_df: DataFrame) -> DataFrame:
    """Prepare an aggregate for a join on its own grouping key, where the other side may be skewed.

    Spark overestimates the size of an aggregate, and cannot split a skewed join that reuses its
    partitioning. Once materialized, the aggregate is broadcast if small; otherwise the join can be split.
    """
    return materialize_if_large(aggregated_df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table with a flat schema if its estimated size is within the limit.

    This avoids shuffling the other side of a join. A larger table is returned unchanged.
    """
    length_exprs = [
        f"ifnull(octet_length({name}), 0)"
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    size_bytes = df.selectExpr(
        f"sum({' + '.join([f'{8 * (len(df.columns) + 2)}L', *length_exprs])})"
    ).first()[0]
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    return df.hint("broadcast") if (size_bytes or 0) <= max_bytes else df


def repartition_across_cores(df: DataFrame, *partition_keys: str) -> DataFrame:
    """Repartition across all cores before a fan-out join, since Spark sizes tasks by their input alone."""
    return df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, *partition_keys
    )


def find_skewed_groups(
    df: DataFrame, group_keys: Sequence[str], order: Sequence[str]
) -> SkewedGroups | None:
    """Detect skewed groups, if any, and split them along `order` into slices of similar size.

    A group is skewed if it is larger than both `spark.tallyhouse.groupRows` and an average shuffle
    partition, so the partition count bounds the number of skewed groups and slice boundaries.
    Both are estimated from samples, which affect only how work is distributed, never the result.
    Sampling runs once per DataFrame and set of keys.
    """
    cache_key = (tuple(group_keys), tuple(order), _get_group_row_limit(df.sparkSession))
    return (
        None
        if is_small(df)
        else _get_cached_stat(
            df, cache_key, lambda: _sample_skewed_groups(df, group_keys, order)
        )
    )


def _sample_skewed_groups(
    df: DataFrame, group_keys: Sequence[str], order: Sequence[str]
) -> SkewedGroups | None:
    spark = df.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    row_limit = max(
        _get_group_row_limit(spark),
        _get_cached_stat(df, "rows", df.count) / num_partitions,
    )
    sample_fraction = min(1.0, SAMPLED_ROWS / row_limit)
    is_hot = "true"
    if group_keys:
        group_hash = f"xxhash64({', '.join(group_keys)})"
        sample_counts = (
            df.selectExpr(f"{group_hash} AS key")
            .sample(sample_fraction, seed=0)
            .groupBy("key")
            .count()
        )
        if not (
            hot_keys := sample_counts.filter(
                f"count > {double(row_limit * sample_fraction)}"
            ).collect()
        ):
            return None
        is_hot = f"{group_hash} IN ({', '.join(f'{row.key}L' for row in hot_keys)})"
    # Sort and downsample in Spark, so that only the slice boundaries are collected to the driver.
    sorted_sample = (
        df.filter(is_hot)
        .selectExpr(*order)
        .sample(sample_fraction, seed=0)
        .orderBy(*order)
    )
    stride = max(1, round(row_limit * sample_fraction / SLICES_PER_LIMIT))
    boundaries = (
        sorted_sample.selectExpr("*", "monotonically_increasing_id() AS _nth")
        .filter(f"_nth % {stride} = 0")
        .drop("_nth")
    )
    arrow_table = boundaries.toArrow()
    return SkewedGroups(
        is_hot,
        _slice_index_expr(order, len(arrow_table)),
        spark.createDataFrame(arrow_table, boundaries.schema),
    )


def _slice_index_expr(order: Sequence[str], num_boundaries: int) -> str:
    """Return SQL that counts the boundaries in `_cuts` at or before a row, using binary search."""
    strides = ", ".join(
        str(2**bit) for bit in reversed(range(max(num_boundaries, 1).bit_length()))
    )
    boundary_reached = f"get(_cuts, passed + stride - 1) <= struct({', '.join(order)})"
    return f"aggregate(array({strides}), 0, (passed, stride) -> IF({boundary_reached}, passed + stride, passed))"


def _get_cached_stat(
    df: DataFrame, cache_key: object, compute: Callable[[], Any]
) -> Any:
    stats = _stats_cache.setdefault(df, {})
    if cache_key not in stats:
        stats[cache_key] = compute()
    return stats[cache_key]


def _get_group_row_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS)))
