"""Tests for running aggregates against a Python reference implementation, with and without slicing skewed groups."""

from __future__ import annotations

from random import Random

import pytest

from tallyhouse.functions import wide
from tallyhouse.operators.scan import (
    LastValue,
    RunningSum,
    RunningWideSum,
    previous,
    with_running_aggregates,
)
from tallyhouse.operators.skew import GROUP_ROWS_SETTING, find_skewed_groups
from tallyhouse.sources.scratch import materialize
from tests.frames import create_df, collect_dict, collect_tuples

SCHEMA = "key STRING, block BIGINT, place BIGINT, value BIGINT"


def generate_skewed_rows():
    """Generate rows where about half share one key and a third share one block, with leading nulls and long null runs."""
    rng = Random(0)
    return [
        (
            rng.choice(["hot", "hot", None, f"cold {rng.randrange(40)}"]),
            200 if 200 <= i < 400 else i,
            i,
            rng.randint(-9, 9) if i // 100 % 2 and rng.random() < 0.5 else None,
        )
        for i in range(600)
    ]


def run_reference_scan(rows, grouped, backward):
    values_by_key, results = {}, {}
    for key, _, row_index, value in reversed(rows) if backward else rows:
        prior_values = values_by_key.setdefault(key if grouped else "all", [])
        running_values = prior_values if value is None else [*prior_values, value]
        last_values = [
            values[-1] if values else None for values in (running_values, prior_values)
        ]
        results[row_index] = (
            sum(running_values) if running_values else None,
            sum(prior_values),
            *last_values,
        )
        prior_values[:] = running_values
    return results


def run_spark_scan(spark, rows, grouped, backward):
    result_df = with_running_aggregates(
        create_df(spark, SCHEMA, Random(1).sample(rows, len(rows))),
        ["key"] if grouped else [],
        ["block", "place"],
        backward=backward,
        total=RunningSum("value"),
        earlier_total=RunningWideSum(wide.split("value", 0), inclusive=False),
        latest=LastValue("value"),
        earlier=previous("value"),
    )
    assert result_df.columns == [
        "key",
        "block",
        "place",
        "value",
        "total",
        "earlier_total",
        "latest",
        "earlier",
    ]
    return collect_dict(
        result_df,
        "place",
        f"struct(total, {wide.to_double('earlier_total')}, latest, earlier)",
    )


@pytest.mark.parametrize("sliced", [False, True])
@pytest.mark.parametrize("grouped", [False, True])
@pytest.mark.parametrize("backward", [False, True])
def test_running_aggregates_match_python_reference(
    request, spark, sliced, grouped, backward
):
    if sliced:
        request.getfixturevalue("hot_groups")
    rows = generate_skewed_rows()
    assert run_spark_scan(spark, rows, grouped, backward) == run_reference_scan(
        rows, grouped, backward
    )


def test_skewed_group_is_sliced_evenly_within_skewed_block(spark):
    df = spark.range(900_000).selectExpr(
        "IF(id % 3 = 0, -1, id) AS key", "least(id, 300000) AS block", "id"
    )
    skewed_groups = find_skewed_groups(df, ["key"], ["block", "id"])
    assert find_skewed_groups(df, ["key"], ["block", "id"]) is skewed_groups
    keys, _, sizes = zip(
        *collect_tuples(
            skewed_groups.with_slice(df.filter(skewed_groups.is_hot))
            .groupBy("key", "_slice")
            .count()
        )
    )
    assert (set(keys), sum(sizes)) == ({-1}, 300_000)
    assert max(sizes) < 900_000 / 16


def test_detects_skew_from_join_fan_out_on_small_files(spark):
    small_df = materialize(spark.range(1000).selectExpr("0 AS key", "id"))
    assert find_skewed_groups(small_df, ["key"], ["id"]) is None
    assert find_skewed_groups(
        small_df.join(small_df.toDF("key", "other"), "key"), ["key"], ["id", "other"]
    )


def test_slice_boundaries_are_limited_and_not_inlined_in_sql_with_many_partitions(
    spark,
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2000")
    session.conf.set(GROUP_ROWS_SETTING, "100")
    skewed_groups = find_skewed_groups(session.range(2_000_000), [], ["id"])
    assert 3 * 2000 < skewed_groups.cuts.count() < 5 * 2000
    assert len(skewed_groups.is_hot + skewed_groups.slice_number) < 300


def test_uniform_groups_are_not_sliced(spark):
    assert (
        find_skewed_groups(
            spark.range(900_000).selectExpr("id % 100 AS key", "id"), ["key"], ["id"]
        )
        is None
    )


def test_running_aggregates_handle_empty_input(spark, hot_groups):
    empty_df = create_df(spark, SCHEMA, generate_skewed_rows()).filter("place < 0")
    assert with_running_aggregates(
        empty_df, [], ["place"], total=RunningSum("value")
    ).isEmpty()
