"""Reconciliation checks that rewards reach the intended recipients."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from tallyhouse.functions.amounts import ZERO_AMOUNT
from tallyhouse.functions.sql import exprs, is_in
from tallyhouse.functions.times import is_before
from tallyhouse.operators import accrual, staking
from tallyhouse.sources.schemas import CHAIN_ORDER
from tallyhouse.sources.scratch import materialize

REWARD_CATEGORIES = ("direct", "stakers", "unstaked", "protocol", "no_value")


def reconcile_rewards(
    credits: DataFrame, block_states: DataFrame, stakes: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Attribute every second of the ledger to one of five categories. Only the first two are paid out.

    direct: paid to the holder. stakers: distributed by a staking contract. unstaked: earned by a
    staking contract with no stakes. protocol: earned by the exchange's own contracts.
    no_value: elapsed while the total liquidity value was zero.
    """
    holder_rewards = (
        credits.groupBy("address")
        .agg(*exprs(f"{accrual.reward_sum('earned')} AS amount"))
        .join(staking.get_staking_contracts(stakes), "address", "left_anti")
        .join(
            contracts.selectExpr("contract AS address", "contract"), "address", "left"
        )
        .selectExpr("IF(contract IS NULL, 'direct', 'protocol') AS bucket", "amount")
    )
    staking_rewards = staking.with_total_stake(
        staking.contract_credits(credits, stakes), stakes
    ).selectExpr("IF(total_stake = 0, 'unstaked', 'stakers')", "earned")
    unallocated_rewards = (
        accrual.build_value_timeline(block_states)
        .filter("earlier_value = 0")
        .selectExpr("'no_value'", "CAST(granted AS DOUBLE)")
    )
    category_defaults = credits.sparkSession.sql(
        "VALUES " + ", ".join(f"('{category}', 0D)" for category in REWARD_CATEGORIES)
    )
    all_rewards = (
        holder_rewards.union(staking_rewards)
        .union(unallocated_rewards)
        .union(category_defaults)
    )
    return all_rewards.groupBy("bucket").agg(
        *exprs(f"{accrual.reward_sum('amount')} AS amount")
    )


def reconcile_stakes(
    stakes: DataFrame, share_legs: DataFrame, excluded_contracts: Sequence[str]
) -> DataFrame:
    """Return each staking contract's reported stakes, the pool shares it holds, and the difference."""
    reported_stakes = (
        stakes.groupBy(*staking.STAKE_KEY)
        .agg(*exprs("sum(stake_delta) AS stake"))
        .groupBy("staking_contract")
        .agg(
            *exprs(
                "sum(stake) AS staked",
                "count(*) AS stakers",
                "count_if(stake < 0) AS overdrawn_stakers",
            )
        )
    )
    share_balances = share_legs.groupBy(*exprs("address AS staking_contract")).agg(
        *exprs("sum(share_delta) AS shares", "count(DISTINCT pool) AS positions")
    )
    shares_held_expr = f"coalesce(shares, {ZERO_AMOUNT})"
    return reported_stakes.join(share_balances, "staking_contract", "left").selectExpr(
        *reported_stakes.columns,
        f"{shares_held_expr} AS shares_held",
        "coalesce(positions, 0) AS pools",
        f"{shares_held_expr} - staked AS gap",
        f"{is_in('staking_contract', excluded_contracts)} AS excluded",
    )


def find_contract_payouts(
    payouts: DataFrame, traces: DataFrame, logs: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return payouts to contracts, with each contract's creation time and number of logs emitted before the cutoff."""
    contract_creations = (
        traces.filter("trace_type = 'create' AND status = 1")
        .groupBy(*exprs("to_address AS address"))
        .agg(*exprs("min(block_timestamp) AS created"))
    )
    contract_payouts = materialize(payouts.join(contract_creations, "address"))
    log_counts = (
        logs.filter(is_before(cutoff))
        .join(contract_payouts, "address", "left_semi")
        .groupBy("address")
        .agg(*exprs(f"count(DISTINCT {', '.join(CHAIN_ORDER)}) AS logs"))
    )
    return contract_payouts.join(log_counts, "address", "left").selectExpr(
        *contract_payouts.columns, "coalesce(logs, 0) AS emitted_logs"
    )
