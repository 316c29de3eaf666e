"""Incremental jobs that merge into or append to stored tables."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.times import is_before, start_of_day, utc_quarter
from tallyhouse.operators.ledger import POSITION_KEY
from tallyhouse.plans.distribution import Distribution
from tallyhouse.plans.history import HistoryPlan
from tallyhouse.plans.incremental import RewardStore
from tallyhouse.plans.merges import BalanceStore, PayoutStore
from tallyhouse.plans.scenarios import compute_scenario_payouts
from tallyhouse.queries.definitions import build_definition_sql
from tallyhouse.sources.raw import RawLedger
from tallyhouse.sources.scratch import new_output_folder
from tallyhouse.terms import DEFAULT_TERMS, Terms

EARLIER_TERMS = Terms(cutoff=datetime(2020, 7, 1, tzinfo=UTC))
FIRST_RUN_ENDS = datetime(2020, 8, 1, tzinfo=UTC)

PAYOUT_CHANGES_SQL = f"""
SELECT address,
       CASE WHEN earlier.earnings IS NULL THEN 'insert'
            WHEN later.earnings IS NULL THEN 'delete'
            WHEN earlier.reasons != later.reasons OR abs(later.earnings - earlier.earnings) > 1e-6 THEN 'update'
            ELSE 'keep' END AS change,
       earlier.earnings AS old_earnings, later.earnings AS new_earnings,
       earlier.reasons AS old_reasons, later.reasons AS new_reasons
FROM ({build_definition_sql("address_payouts", EARLIER_TERMS)}) earlier
FULL JOIN ({build_definition_sql("address_payouts")}) later USING (address)
"""


def balances_merge(
    spark: SparkSession, input_folder: str, output_folder: str | None = None
) -> DataFrame:
    """Build the token balance table in quarterly batches, replaying the last batch to exercise idempotency."""
    transfers = RawLedger(spark, input_folder).transfers
    store = BalanceStore(spark, output_folder or new_output_folder(spark, "balances"))
    quarters = transfers.selectExpr(
        f"sort_array(collect_set({utc_quarter()}))"
    ).first()[0]
    for quarter in quarters + quarters[-1:]:
        start, end = (
            start_of_day(f"add_months(DATE '{quarter}', {months})") for months in (0, 3)
        )
        store.apply(
            str(quarter),
            transfers.filter(f"block_timestamp >= {start} AND block_timestamp < {end}"),
        )
    return store.table.read()


def payouts_merge(
    spark: SparkSession,
    input_folder: str,
    output_folder: str | None = None,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Write the payouts for an earlier cutoff, merge in the current payouts, and return the change set."""
    store = PayoutStore(spark, output_folder or new_output_folder(spark, "payouts"))
    previous_payouts, current_payouts = compute_scenario_payouts(
        HistoryPlan(spark, input_folder, one_pass=True), [EARLIER_TERMS, terms]
    )
    store.table.commit(
        f"{EARLIER_TERMS.cutoff:%Y-%m-%d}", previous_payouts, overwrite=True
    )
    return store.merge(f"{terms.cutoff:%Y-%m-%d}", current_payouts)


def incremental_rewards(
    spark: SparkSession,
    input_folder: str,
    output_folder: str | None = None,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Accrue position rewards in two batches, resuming the second from stored state, and return both totals."""
    plan = Distribution.open(spark, input_folder, terms)
    folder = output_folder or new_output_folder(spark, "rewards")

    def run_batch(batch_id: str, condition: str) -> DataFrame:
        store = RewardStore(
            spark,
            folder,
            plan.secondary_links,
            plan.history.hub_token,
            terms.price_floor_coins,
        )
        store.extend(batch_id, plan.pool_ledger.filter(condition))
        return store.rewards(as_of=batch_id)

    first_rewards = run_batch("first", is_before(FIRST_RUN_ENDS)).selectExpr(
        *POSITION_KEY, "reward AS first_reward"
    )
    second_rewards = run_batch("second", f"NOT {is_before(FIRST_RUN_ENDS)}")
    return second_rewards.join(first_rewards, list(POSITION_KEY), "left").selectExpr(
        *POSITION_KEY, "coalesce(first_reward, 0D) AS first_reward", "reward"
    )
