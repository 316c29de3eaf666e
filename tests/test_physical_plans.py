"""Tests for physical plan properties that cannot be verified from query results alone."""

from __future__ import annotations

import re

import pytest

from tallyhouse.functions.times import is_before, utc_month
from tallyhouse.operators import accrual, collectibles, pools, users
from tallyhouse.operators.scan import RunningSum, with_running_aggregates
from tallyhouse.operators.skew import is_small
from tallyhouse.plans.distribution import Distribution
from tallyhouse.queries import reports
from tallyhouse.sources.raw import RawLedger
from tests.chain import COLLECTIBLE, V1_FACTORY


@pytest.fixture(scope="module")
def plan(spark, awkward_ledger):
    return Distribution.open(spark, awkward_ledger)


@pytest.fixture
def explain(capsys):
    def grep_plan(df, pattern):
        df.explain("formatted")
        return "\n".join(
            line
            for line in capsys.readouterr().out.splitlines()
            if re.search(pattern, line)
        )

    return grep_plan


def test_known_address_and_cutoff_filters_are_pushed_down(plan, explain):
    raw = plan.raw
    assert V1_FACTORY in explain(
        pools.extract_pool_creations(raw.logs, raw.layouts, raw.deployment),
        "PushedFilters",
    )
    transfers_df = collectibles.get_collectible_transfers(
        raw.transfers.filter(is_before(plan.terms.cutoff)), COLLECTIBLE
    )
    assert f"EqualTo(token_address,{COLLECTIBLE})" in explain(
        transfers_df, "PushedFilters"
    )
    assert "LessThan(block_timestamp" in explain(plan.share_legs, "PushedFilters")


def test_unused_wide_columns_are_pruned(plan, explain):
    users_df = users.protocol_users(plan.approaches, plan.history.protocol_contracts)
    read_schemas = explain(users_df, "ReadSchema")
    assert "from_address" in read_schemas
    assert not re.search("transaction_hash|trace_id|value", read_schemas)
    assert "transaction_hash" not in explain(plan.history.coin_flows, "ReadSchema")


def test_distribution_reads_raw_logs_only_for_registry_and_decoded_table(plan):
    history = plan.history
    stakes_df = plan.decode_stakes(plan.share_legs, plan.raw.deployment)
    for df in (
        history.events(pools.SYNC_EVENTS),
        history.v1_trades,
        history.coin_flows,
        stakes_df,
    ):
        assert df.inputFiles() and not any(
            "event_logs" in file for file in df.inputFiles()
        )


def test_deduplication_uses_hash_aggregate_instead_of_sort_aggregate(plan, explain):
    for df in (plan.history.v1_trades, plan.share_legs):
        assert explain(df, "HashAggregate") and not explain(df, "SortAggregate")


def test_cutoff_prunes_monthly_partitions(spark, plan, explain, tmp_path):
    monthly_df = plan.raw.transfers.selectExpr("*", f"{utc_month()} AS block_month")
    monthly_df.write.partitionBy("block_month").parquet(
        str(tmp_path / "token_transfers.parquet")
    )
    pruned_df = RawLedger(spark, str(tmp_path)).transfers_before(plan.terms.cutoff)
    assert "<= 2020-08-31" in explain(pruned_df, "PartitionFilters")
    expected_df = RawLedger(
        spark, {"token_transfers": plan.raw.transfers}
    ).transfers_before(plan.terms.cutoff)
    assert (
        pruned_df.columns == expected_df.columns
        and pruned_df.count() == expected_df.count() < monthly_df.count()
    )


def test_high_volume_routers_are_aggregated_before_shuffle_anti_join(
    spark, awkward_ledger, explain
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    activity_df = Distribution.open(session, awkward_ledger).user_activity
    plan_tokens = explain(
        activity_df, r"^[ :+-]*(\w+Join LeftAnti|HashAggregate|Union)"
    ).split()
    assert (
        plan_tokens.index("LeftAnti")
        < plan_tokens.index("HashAggregate")
        < plan_tokens.index("Union")
    )


def test_accrual_avoids_python_udfs_and_uses_only_equi_joins(plan, explain):
    credits_df = accrual.position_credits(plan.share_moves, plan.block_states)
    assert explain(credits_df, "Window")
    assert not explain(credits_df, "Python|Cartesian|NestedLoop")


def test_top_providers_applies_per_pool_limit_before_shuffle(
    spark, awkward_ledger, explain
):
    assert explain(
        reports.top_providers(spark, awkward_ledger), r"row_number\(\), 10, Partial"
    )


def test_skewed_group_in_single_partition_is_spread_across_tasks(spark):
    df = (
        spark.range(900_000)
        .selectExpr("IF(id % 3 = 0, -1, id) AS key", "id")
        .repartition(8, "key")
    )
    assert not is_small(df)
    result_df = with_running_aggregates(
        df, ["key"], ["id"], like=df, total=RunningSum("id")
    ).selectExpr("*", "spark_partition_id() AS task")
    task_counts = (
        result_df.filter("key < 0 AND total >= 0").groupBy("task").count().collect()
    )
    assert sum(row["count"] for row in task_counts) == 300_000
    assert max(row["count"] for row in task_counts) < 150_000
