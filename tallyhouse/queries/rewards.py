"""Liquidity reward queries at each level: exchange, linking token, pool, position and staker."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import accrual, staking, valuation
from tallyhouse.plans.distribution import Distribution
from tallyhouse.plans.history import HistoryPlan
from tallyhouse.reports import ownership
from tallyhouse.sources.scratch import (
    materialize,
    new_output_folder,
    short_lived_tables,
)
from tallyhouse.sources.stages import StageStore
from tallyhouse.terms import DEFAULT_TERMS, Terms


def reward_rate(
    spark: SparkSession, input_folder: str, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Return the exchange's total liquidity value and cumulative reward per coin of liquidity after each block."""
    return accrual.reward_rate(
        Distribution.open(spark, input_folder, terms).block_states
    )


def linking_token_rewards(
    spark: SparkSession, input_folder: str, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Return the reward allocated through each linking token to pools that do not contain the hub token."""
    return accrual.linking_token_rewards(
        Distribution.open(spark, input_folder, terms).block_states
    )


def pool_rewards(
    spark: SparkSession, input_folder: str, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Return each pool's final value and the reward accrued from its share of total liquidity value."""
    plan = Distribution.open(spark, input_folder, terms)
    final_states = valuation.compute_final_states(
        plan.pool_ledger,
        plan.secondary_links,
        plan.history.hub_token,
        plan.terms.price_floor_coins,
    )
    final_values = final_states.selectExpr(
        "pool", f"{valuation.POOL_VALUE} AS final_value"
    )
    return accrual.pool_rewards(plan.block_states).join(final_values, "pool")


def share_reward_index(
    spark: SparkSession,
    input_folder: str,
    output_folder: str | None = None,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Write each pool's earnings and reward per share at every ledger row, so that any credit can be recomputed."""
    store = StageStore(
        spark, output_folder or new_output_folder(spark, "index"), terms.as_json()
    )
    store.require_absent("share_reward_index")
    with short_lived_tables(spark):
        valued_ledger = materialize(
            Distribution.open(spark, input_folder, terms).valued_ledger
        )
        block_states = materialize(valuation.extract_block_states(valued_ledger))
        return store.write(
            "share_reward_index",
            accrual.share_reward_index(valued_ledger, block_states),
        )


def position_rewards(
    spark: SparkSession, input_folder: str, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Return the reward per holder and pool, before staking contract rewards are redistributed to stakers."""
    return Distribution.open(spark, input_folder, terms).position_rewards


def stake_events(
    spark: SparkSession, input_folder: str, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Return deposits and withdrawals of pool shares at staking contracts as signed deltas."""
    plan = Distribution(HistoryPlan(spark, input_folder), terms)
    return plan.decode_stakes(plan.share_legs, plan.raw.deployment)


def stake_balances(
    spark: SparkSession, input_folder: str, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Return the staker's balance and the staking contract's total after every stake event."""
    return staking.stake_balances(materialize(stake_events(spark, input_folder, terms)))


def staker_rewards(
    spark: SparkSession, input_folder: str, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Allocate each staking contract's rewards to its stakers, pro rata to their stakes at the time."""
    return Distribution.open(spark, input_folder, terms).staker_rewards


def depositor_rewards(
    spark: SparkSession, input_folder: str, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Attribute the rewards of custodians (contracts that hold shares but have no stake events) to depositors."""
    plan = Distribution.open(spark, input_folder, terms)
    share_transfers = plan.share_moves
    custodians = ownership.find_custodians(
        plan.raw.traces,
        share_transfers,
        plan.stake_events,
        plan.history.protocol_contracts,
    )
    return ownership.depositor_rewards(
        share_transfers, plan.position_credits, custodians
    )
