"""Generate a statement for each payee of a distribution stored in catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.sql import exprs
from tallyhouse.operators.accrual import reward_sum
from tallyhouse.operators.claims import build_indexed_claims
from tallyhouse.plans.distribution import Distribution
from tallyhouse.plans.history import HistoryPlan
from tallyhouse.plans.publishing import VerificationError
from tallyhouse.plans.run import STAGES
from tallyhouse.sources.catalog import CatalogStore
from tallyhouse.sources.scratch import materialize, short_lived_tables
from tallyhouse.terms import Terms

STATEMENTS_TABLE = "payee_statements"
AMOUNT_COLUMNS = {
    "user": "user_grant",
    "collectible": "collectible_grant",
    "pool": "pool_reward",
    "staking": "staking_reward",
}
# Relative tolerance. Floating-point error scales with the gross amount, which negative balances can make large.
TOLERANCE = 1e-9


def issue_statements(spark: SparkSession, namespace: str) -> DataFrame:
    """Write and return `payee_statements` for the run in `namespace`, using the terms recorded with that run.

    A statement contains the payout, its breakdown by origin, the interactions that qualify for the user
    grant, and the claim index. Nothing is written unless every statement reconciles with the stored payout.
    """
    parameters = CatalogStore(spark, namespace).recorded_parameters("address_payouts")
    store = CatalogStore(spark, namespace, parameters)
    store.require_absent(STATEMENTS_TABLE)
    with short_lived_tables(spark):
        source = parameters.get("input_folder") or parameters["input_tables"]
        plan = Distribution(
            HistoryPlan(spark, source, store, STAGES), Terms.from_json(parameters)
        )
        statements = materialize(_build_statements(plan))
        if mismatch_count := statements.filter(
            f"abs({' + '.join(AMOUNT_COLUMNS.values())} - earnings) > {TOLERANCE} * gross"
        ).count():
            raise VerificationError(
                f"{mismatch_count} statements do not add up to their stored payout"
            )
        return store.write(STATEMENTS_TABLE, statements.drop("gross"))


def _build_statements(plan: Distribution) -> DataFrame:
    amounts_by_origin = plan.payout_breakdown.groupBy("address", "origin").agg(
        *exprs(f"{reward_sum('amount')} AS amount", "sum(abs(amount)) AS gross")
    )
    pivot_exprs = (
        f"sum(IF(origin = '{origin}', amount, 0D)) AS {name}"
        for origin, name in AMOUNT_COLUMNS.items()
    )
    amounts = amounts_by_origin.groupBy("address").agg(
        *exprs(*pivot_exprs, "sum(gross) AS gross")
    )
    return (
        plan.address_payouts.join(amounts, "address", "left")
        .join(plan.user_activity, "address", "left")
        .join(
            build_indexed_claims(plan.payouts_hex).select("address", "claim_index"),
            "address",
            "left",
        )
        .selectExpr(
            "address",
            "earnings",
            "reasons",
            *(
                f"coalesce({name}, 0D) AS {name}"
                for name in (*AMOUNT_COLUMNS.values(), "gross")
            ),
            "coalesce(calls + transfers, 0) AS contacts",
            "first_contact",
            "claim_index",
        )
    )
