"""Compute grant costs for every candidate cutoff day without running a distribution for each.

An address's group membership changes on only a few days. These deltas are aggregated per day, and a
running sum over the calendar gives the size of each group.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import double, exprs, is_in
from tallyhouse.functions.times import utc_day
from tallyhouse.operators import collectibles, staking
from tallyhouse.sources.scratch import materialize
from tallyhouse.terms import Terms

GROUPS = ("contact_users", "providers", "users", "collectors")

# The earliest cutoff day that includes a given row.
_EFFECTIVE_CUTOFF_DAY = f"{utc_day()} + 1"


def compute_user_deltas(
    interactions: DataFrame,
    share_legs: DataFrame,
    stakes: DataFrame,
    contracts: DataFrame,
) -> DataFrame:
    """Return rows of cutoff_day and the deltas in contact_users, providers and users, over the full history."""
    first_holding_days = materialize(
        share_legs.groupBy("address").agg(
            *exprs(f"min({_EFFECTIVE_CUTOFF_DAY}) AS holds")
        )
    )
    # A contract's own stake events take effect only once it has held shares. Earlier events then apply retroactively.
    effective_stakes = stakes.join(
        first_holding_days.toDF("staking_contract", "holds"), "staking_contract", "left"
    ).selectExpr(
        *staking.STAKE_KEY,
        f"greatest({_EFFECTIVE_CUTOFF_DAY}, IF({is_in('event', staking.FRONT_EVENTS)}, NULL, holds)) AS day",
    )
    role_dfs = (
        interactions.filter("address IS NOT NULL").selectExpr(
            "address", f"{_EFFECTIVE_CUTOFF_DAY} AS approaches"
        ),
        first_holding_days,
        effective_stakes.selectExpr("staker AS address", "day AS stakes"),
        effective_stakes.selectExpr("staking_contract AS address", "day AS hands_on"),
    )
    role_cols = ("approaches", "holds", "stakes", "hands_on")
    role_start_days = (
        _union_by_name(role_dfs)
        .groupBy("address")
        .agg(*exprs(*(f"min({role}) AS {role}" for role in role_cols)))
    )

    def build_membership_predicates(day: str) -> dict[str, str]:
        has_role = {role: f"coalesce({role} <= {day}, false)" for role in role_cols}
        is_contact_user = f"(is_outside AND {has_role['approaches']})"
        is_provider = f"(is_outside AND {has_role['holds']} AND NOT {has_role['hands_on']} OR {has_role['stakes']})"
        return {
            "contact_users": is_contact_user,
            "providers": is_provider,
            "users": f"({is_contact_user} OR {is_provider})",
        }

    is_member = build_membership_predicates("cutoff_day")
    was_member = build_membership_predicates("cutoff_day - 1")
    return (
        _flag_external_addresses(role_start_days, contracts)
        .selectExpr(
            "*",
            f"explode(array_distinct(array_compact(array({', '.join(role_cols)})))) AS cutoff_day",
        )
        .selectExpr(
            "cutoff_day",
            *(
                f"int({is_member[group]}) - int({was_member[group]}) AS {group}"
                for group in is_member
            ),
        )
    )


def compute_collector_deltas(transfers: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return rows of cutoff_day and the delta in collectors. Each window partition has at most one row per day."""
    address_window = "OVER (PARTITION BY address ORDER BY cutoff_day)"
    daily_totals = collectibles.accounts(
        transfers.selectExpr("*", f"{_EFFECTIVE_CUTOFF_DAY} AS cutoff_day"),
        "cutoff_day",
    )
    running_totals = (
        f"sum({column}) {address_window} AS {column}"
        for column in ("net_amount", "burnt")
    )
    return (
        _flag_external_addresses(daily_totals, contracts)
        .selectExpr("address", "cutoff_day", "is_outside", *running_totals)
        .selectExpr(
            "*",
            f"int(is_outside AND {collectibles.HOLDS_A_TOKEN} OR {collectibles.HAS_REDEEMED}) AS collects",
        )
        .selectExpr(
            "cutoff_day",
            f"collects - lag(collects, 1, 0) {address_window} AS collectors",
        )
    )


def cutoff_costs(
    deltas: Sequence[DataFrame], raw_tables: Sequence[DataFrame], terms: Terms
) -> DataFrame:
    """Return group sizes, total grants and the remaining budget (`pot`) for each day the raw tables span.

    The unpartitioned window processes only one row per calendar day.
    """
    calendar = (
        _union_by_name(
            [
                table.selectExpr(f"{_EFFECTIVE_CUTOFF_DAY} AS day")
                for table in raw_tables
            ]
        )
        .selectExpr("sequence(min(day), max(day)) AS days")
        .selectExpr("explode(days) AS cutoff_day")
    )
    grant_cost = f"users * {double(terms.user_reward)} + collectors * {double(terms.collectible_reward)}"
    return (
        _union_by_name([calendar, *deltas])
        .groupBy("cutoff_day")
        .agg(*exprs(*(f"coalesce(sum({group}), 0) AS {group}" for group in GROUPS)))
        .selectExpr(
            "cutoff_day",
            *(
                f"sum({group}) OVER (ORDER BY cutoff_day) AS {group}"
                for group in GROUPS
            ),
        )
        .selectExpr("*", f"bigint(round({grant_cost})) AS grants")
        .selectExpr("*", f"{round(terms.total_reward)}L - grants AS pot")
    )


def _union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _flag_external_addresses(df: DataFrame, contracts: DataFrame) -> DataFrame:
    joined = df.join(contracts, *exprs("address = contract"), "left")
    return joined.selectExpr(*df.columns, "contract IS NULL AS is_outside")
