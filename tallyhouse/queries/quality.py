"""Data quality checks to run before relying on a distribution."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.times import is_before
from tallyhouse.operators.accrual import pool_rewards
from tallyhouse.plans.distribution import Distribution
from tallyhouse.plans.history import HistoryPlan
from tallyhouse.quality import fairness, grants, inputs, reserves, rewards, validation
from tallyhouse.reports.liquidity import holding_spells
from tallyhouse.sources.raw import RawLedger
from tallyhouse.sources.scratch import materialize, new_output_folder
from tallyhouse.terms import DEFAULT_TERMS, Terms


def rejected_rows(
    spark: SparkSession, input_folder: str, output_folder: str | None = None
) -> DataFrame:
    """Split the raw logs and transfers into accepted and quarantine tables, and return the quarantined rows."""
    folder = output_folder or new_output_folder(spark, "validation")
    quarantine = validation.validate(HistoryPlan(spark, input_folder), folder)
    return quarantine.selectExpr(
        "table_name", "block_number", "log_index", "reason", "copies"
    )


def signature_census(spark: SparkSession, input_folder: str) -> DataFrame:
    """Profile logs by signature to show coverage by the known layouts and use by non-protocol emitters."""
    history = HistoryPlan(spark, input_folder)
    return inputs.profile_signatures(
        history.raw.logs, history.raw.layouts, history.protocol_contracts
    )


def transfer_log_mismatches(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return mismatches between the transfer table and the Transfer logs it was extracted from."""
    raw = RawLedger(spark, input_folder)
    return inputs.find_transfer_log_mismatches(raw.transfers, raw.logs, raw.layouts)


def overdrawn_balances(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return accounts that sent more of a token than they had received."""
    return inputs.find_negative_balances(RawLedger(spark, input_folder).transfers)


def oversized_tokens(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return tokens and pools whose transfer amounts have too many digits for exact arithmetic."""
    history = HistoryPlan(spark, input_folder)
    return inputs.find_oversized_tokens(history.raw.transfers, history.all_pools)


def reserve_mismatches(spark: SparkSession, input_folder: str) -> DataFrame:
    """Compare each pool's reported reserves with its transfer-derived balances to detect unreliable snapshots."""
    history = HistoryPlan(spark, input_folder)
    return reserves.reserve_mismatches(
        history.v2_syncs, history.v2_pools, history.raw.transfers
    )


def reward_reconciliation(
    spark: SparkSession, input_folder: str, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Categorize every second of reward as paid directly, paid to stakers, or unpaid with a reason."""
    plan = Distribution.open(spark, input_folder, terms)
    return rewards.reconcile_rewards(
        plan.position_credits,
        plan.block_states,
        plan.stake_events,
        plan.history.protocol_contracts,
    )


def stake_backing(
    spark: SparkSession, input_folder: str, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Compare reported stakes with shares held, including for excluded contracts, to detect unreliable events."""
    plan = Distribution.open(spark, input_folder, terms)
    deployment = plan.raw.deployment
    legs = materialize(plan.share_legs)
    stakes = plan.decode_stakes(legs, replace(deployment, excluded_staking=()))
    return rewards.reconcile_stakes(stakes, legs, deployment.excluded_staking)


def contract_payouts(
    spark: SparkSession, input_folder: str, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Return payouts to contracts, which may be unable to claim them or may have undetected stakers."""
    plan = Distribution.open(spark, input_folder, terms)
    return rewards.find_contract_payouts(
        plan.address_payouts, plan.raw.traces, plan.raw.logs, plan.terms.cutoff
    )


def idle_grantees(
    spark: SparkSession, input_folder: str, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Return addresses that qualify for the user grant only by appearing in a share transfer or stake event."""
    plan = Distribution.open(spark, input_folder, terms)
    holding_periods = holding_spells(plan.pool_ledger)
    return fairness.idle_grantees(
        plan.provider_earnings, plan.protocol_users, holding_periods, plan.stake_events
    )


def unrewarded_pools(
    spark: SparkSession, input_folder: str, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Return pools whose holders earned no reward, with the cause."""
    plan = Distribution.open(spark, input_folder, terms)
    block_states = plan.block_states
    holding_periods = holding_spells(plan.pool_ledger)
    return fairness.unrewarded_pools(
        pool_rewards(block_states),
        holding_periods,
        block_states,
        plan.history.overflowing_pools,
    )


def timed_staker_rewards(
    spark: SparkSession, input_folder: str, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Compare each staker's actual reward with its reward if every credit were prorated over its accrual period."""
    plan = Distribution.open(spark, input_folder, terms)
    return fairness.timed_staker_rewards(
        plan.share_moves, plan.block_states, plan.stake_events
    )


def activity_thresholds(
    spark: SparkSession, input_folder: str, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Compute the users excluded and the amount saved if the user grant required a minimum number of active days."""
    plan = Distribution.open(spark, input_folder, terms)
    interactions = plan.history.approaches(terms.cutoff)
    contracts = plan.history.protocol_contracts
    return grants.evaluate_activity_thresholds(
        interactions, contracts, plan.provider_earnings, terms.user_reward
    )


def round_trip_traders(
    spark: SparkSession, input_folder: str, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Count each v1 buyer's pre-cutoff trades that reversed direction within an hour, a sign of wash trading."""
    return grants.find_round_trip_traders(
        HistoryPlan(spark, input_folder).v1_trades.filter(is_before(terms.cutoff))
    )
