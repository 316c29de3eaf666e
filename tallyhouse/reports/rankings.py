"""Earnings rankings and payout concentration metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import exprs
from tallyhouse.operators.scan import RunningSum, with_running_aggregates
from tallyhouse.operators.skew import prepare_lookup
from tallyhouse.operators.staking import get_staking_contracts
from tallyhouse.operators.users import filter_external_addresses
from tallyhouse.sources.scratch import materialize


def rank_providers(providers: DataFrame) -> DataFrame:
    """Rank providers by descending earnings, breaking ties by address, and add the cumulative earnings share."""
    order_by = ("descending", "address")
    df = materialize(
        providers.selectExpr("address", "earnings", "-earnings AS descending")
    )
    return (
        with_running_aggregates(
            df,
            [],
            order_by,
            like=df,
            place=RunningSum("1L"),
            so_far=RunningSum("earnings"),
        )
        .withColumn("total", df.selectExpr("sum(earnings)").scalar())
        .selectExpr(
            "address",
            "earnings",
            "place",
            "try_divide(so_far, total) AS cumulative_share",
        )
    )


def get_top_providers(
    rewards: DataFrame, stakes: DataFrame, contracts: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each pool's top external holders by positive reward, with their share of its positive external rewards.

    Spark also applies the row number limit before the shuffle, so large pools do not cause skew.
    """
    earners = materialize(
        filter_external_addresses(rewards.filter("reward > 0"), "address", contracts)
    )
    top_earners = earners.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY pool ORDER BY reward DESC, address) AS place",
    ).filter(f"place <= {top_n}")
    return (
        top_earners.join(
            earners.groupBy("pool").agg(*exprs("sum(reward) AS pool_reward")), "pool"
        )
        .join(
            get_staking_contracts(stakes).selectExpr("address", "true AS stakes"),
            "address",
            "left",
        )
        .selectExpr(
            "pool",
            "place",
            "address",
            "reward",
            "reward / pool_reward AS reward_share",
            "stakes IS NOT NULL AS is_staking_contract",
        )
    )


def compute_payout_concentration(payouts: DataFrame) -> DataFrame:
    """Compute the exact median, top-1% share and Gini coefficient of payouts, overall and per set of reasons.

    Most addresses get the same flat grant, so equal amounts are pre-aggregated into one row
    that covers ranks `low` to `high` within its cohort.
    """
    counts = materialize(
        payouts.selectExpr("explode(array(reasons, 'all')) AS cohort", "earnings")
        .groupBy("cohort", "earnings")
        .agg(*exprs("count(*) AS copies"))
    )
    cohort_sizes = counts.groupBy("cohort").agg(*exprs("sum(copies) AS n"))
    ranked = with_running_aggregates(
        counts, ["cohort"], ["earnings"], like=counts, high=RunningSum("copies")
    )

    def earnings_at(rank: str) -> str:
        return f"max(IF({rank} BETWEEN low AND high, earnings, NULL))"

    top_count_expr = "greatest(0, least(copies, high - (n - (n + 99) DIV 100)))"
    total_expr = "sum(earnings * copies)"
    return (
        ranked.join(prepare_lookup(cohort_sizes), "cohort")
        .selectExpr("*", "high - copies + 1 AS low")
        .groupBy("cohort")
        .agg(
            *exprs(
                "max(n) AS addresses",
                f"{total_expr} AS total",
                f"({earnings_at('(n + 1) DIV 2')} + {earnings_at('n DIV 2 + 1')}) / 2 AS median_earnings",
                f"try_divide(sum(earnings * {top_count_expr}), {total_expr}) AS top_share",
                f"try_divide(sum(earnings * copies * (low + high - n - 1)), max(n) * {total_expr}) + 0D AS gini",
            )
        )
    )
