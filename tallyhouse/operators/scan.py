"""Skew-aware running sums and forward fills over groups of any size.

A window function processes each group in a single task, and one pool or token can account for a
third of the ledger. `with_running_aggregates` uses a plain window when no group is skewed. Otherwise
it range-partitions the skewed groups into *slices* by sort key and aggregates on two levels:

1. each slice is aggregated to one row;
2. a window over those partial aggregates computes each slice's initial state;
3. the initial states are unioned with the data, and a window per group and slice computes the result.

The data is still shuffled only once, and no task has to process more than one slice of a group.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.functions import wide
from tallyhouse.functions.sql import exprs
from tallyhouse.operators.skew import (
    SkewedGroups,
    find_skewed_groups,
    materialize_if_large,
)
from tallyhouse.sources.scratch import materialize


@dataclass(frozen=True)
class RunningAggregate(ABC):
    """A cumulative aggregate over a group's rows, including or excluding the current row. Nulls are ignored."""

    value: str
    inclusive: bool = True

    @abstractmethod
    def over(self, column: str, window: str) -> str:
        """Return SQL that aggregates `column` over a window frame."""

    def of_slice(self, column: str, sort_key: str, backward: bool) -> str:
        """Return SQL that aggregates `column` over a slice's unsorted rows, whose order is given by `sort_key`."""
        return self.over(column, "")


class RunningSum(RunningAggregate):
    """The running sum of a numeric expression."""

    def over(self, column: str, window: str) -> str:
        return f"sum({column}) {window}"


class RunningWideSum(RunningAggregate):
    """The running sum of wide numbers."""

    def over(self, column: str, window: str) -> str:
        return wide.total(column, window)


class LastValue(RunningAggregate):
    """The last non-null value. Over a union of two tables, this is an as-of join."""

    def over(self, column: str, window: str) -> str:
        return f"last({column}, true) {window}"

    def of_slice(self, column: str, sort_key: str, backward: bool) -> str:
        return f"{'min_by' if backward else 'max_by'}({column}, {sort_key}) FILTER (WHERE {column} IS NOT NULL)"


def previous(value: str) -> LastValue:
    """Return an aggregate for the last non-null value before the current row."""
    return LastValue(value, inclusive=False)


def with_running_aggregates(
    df: DataFrame,
    group_keys: Sequence[str],
    order: Sequence[str],
    *,
    backward: bool = False,
    like: DataFrame | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per running aggregate, grouped by `group_keys` and sorted by `order`.

    Args:
        group_keys: the grouping columns; empty to treat all rows as one group.
        order: the sort columns, which must have no ties within a group.
        backward: accumulate from the last row to the first.
        like: a DataFrame used for skew detection. It should be cheap to read and have roughly the
            same `group_keys` and `order` values. It may be `df` itself, if `df` is deterministic.
            If omitted, `df` is used, and is materialized first if it is large.
    """
    if like is None:
        df = like = materialize_if_large(df)
    skewed_groups = find_skewed_groups(like, group_keys, order)
    if skewed_groups and df is not like:
        df = materialize(df)
    return with_sliced_running_aggregates(
        df, group_keys, order, skewed_groups, backward=backward, **aggregates
    )


def with_sliced_running_aggregates(
    df: DataFrame,
    group_keys: Sequence[str],
    order: Sequence[str],
    skewed_groups: SkewedGroups | None,
    *,
    backward: bool = False,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates like `with_running_aggregates`, using the given slices.

    Slice numbers must be non-decreasing along `order`. `df` is read twice if there are skewed groups.
    """
    inputs = df.selectExpr(
        "*", *(f"{agg.value} AS {name}" for name, agg in aggregates.items())
    )
    sort_exprs = [f"{column} {_sort_direction(backward)}" for column in order]
    if skewed_groups is None:
        return inputs.selectExpr(
            *df.columns, *_window_aggregate_exprs(aggregates, group_keys, sort_exprs)
        )
    sliced = skewed_groups.with_slice(inputs)
    initial_states = _aggregate_preceding_slices(
        sliced.filter(skewed_groups.is_hot), group_keys, order, backward, aggregates
    )
    # Repartition explicitly, or Spark would reuse an existing partitioning on the group keys alone.
    return (
        sliced.unionByName(initial_states, allowMissingColumns=True)
        .repartition(*group_keys, "_slice")
        .selectExpr(
            *df.columns,
            "_opening",
            *_window_aggregate_exprs(
                aggregates,
                [*group_keys, "_slice"],
                ["_opening NULLS LAST", *sort_exprs],
            ),
        )
        .filter("_opening IS NULL")
        .drop("_opening")
    )


def _aggregate_preceding_slices(
    sliced: DataFrame,
    group_keys: Sequence[str],
    order: Sequence[str],
    backward: bool,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Return one row per slice of a skewed group, holding the aggregate of all preceding slices."""
    sort_key = f"struct({', '.join(order)})"
    preceding_window = _window_clause(
        group_keys, [f"_slice {_sort_direction(backward)}"], inclusive=False
    )
    initial_state_exprs = [
        f"{agg.over(name, preceding_window)} AS {name}"
        for name, agg in aggregates.items()
    ]
    return (
        sliced.groupBy(*group_keys, "_slice")
        .agg(
            *exprs(
                *(
                    f"{agg.of_slice(name, sort_key, backward)} AS {name}"
                    for name, agg in aggregates.items()
                )
            )
        )
        .selectExpr(*group_keys, "_slice", "true AS _opening", *initial_state_exprs)
    )


def _window_aggregate_exprs(
    aggregates: Mapping[str, RunningAggregate],
    group_keys: Sequence[str],
    sort_exprs: Sequence[str],
) -> list[str]:
    return [
        f"{agg.over(name, _window_clause(group_keys, sort_exprs, agg.inclusive))} AS {name}"
        for name, agg in aggregates.items()
    ]


def _sort_direction(backward: bool) -> str:
    return "DESC" if backward else "ASC"


def _window_clause(
    group_keys: Sequence[str], sort_exprs: Sequence[str], inclusive: bool
) -> str:
    partition_clause = f"PARTITION BY {', '.join(group_keys)}" if group_keys else ""
    frame_end = "CURRENT ROW" if inclusive else "1 PRECEDING"
    return f"OVER ({partition_clause} ORDER BY {', '.join(sort_exprs)} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"
