"""Queries for payout breakdowns, scenario analysis and publishing."""

from __future__ import annotations

from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.amounts import UNITS_PER_COIN
from tallyhouse.functions.sql import double, quote
from tallyhouse.operators import collectibles, payouts, staking
from tallyhouse.operators.transfers import get_in_range_transfers
from tallyhouse.plans import publishing, scenarios
from tallyhouse.plans.distribution import Distribution
from tallyhouse.plans.history import HistoryPlan
from tallyhouse.plans.run import run_distribution
from tallyhouse.plans.statements import issue_statements
from tallyhouse.queries.definitions import build_definition_sql
from tallyhouse.reports import cutoffs
from tallyhouse.sources.catalog import CatalogStore
from tallyhouse.sources.files import Folder
from tallyhouse.sources.raw import RawLedger
from tallyhouse.sources.schemas import INPUT_TABLES
from tallyhouse.sources.scratch import materialize, new_output_folder
from tallyhouse.terms import DEFAULT_TERMS, Terms

SCENARIOS = {
    "base": Terms(),
    "flat": Terms(user_reward=500, collectible_reward=500),
    "late": Terms(cutoff=datetime(2020, 9, 15, tzinfo=UTC), total_reward=200_000_000),
}
PRICE_FLOORS = (0, 1, 10, 100)
STATEMENT_TERMS = Terms(
    datetime(2020, 8, 15, tzinfo=UTC),
    120_000_000,
    user_reward=300,
    collectible_reward=750,
)

SCENARIO_PAYOUTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS scenario, * FROM ({build_definition_sql('address_payouts', terms)})"
    for name, terms in SCENARIOS.items()
)
POOL_REWARDS_BY_FLOOR_SQL = "\nUNION ALL\n".join(
    f"""SELECT {floor} AS floor_coins, pool, kind, reward
        FROM ({build_definition_sql("pool_rewards", Terms(price_floor_coins=floor))})"""
    for floor in PRICE_FLOORS
)


def payout_breakdown(
    spark: SparkSession, input_folder: str, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Break down each address's payout by grant, pool and staking contract to explain the total."""
    return Distribution.open(spark, input_folder, terms).payout_breakdown


def payee_statements(
    spark: SparkSession,
    input_folder: str,
    namespace: str | None = None,
    terms: Terms = STATEMENT_TERMS,
) -> DataFrame:
    """Run a distribution, write its catalog tables to a new namespace, and generate a statement for each payee."""
    namespace = namespace or f"distribution_{uuid4().hex}"
    spark.sql(
        f"CREATE NAMESPACE {namespace} LOCATION {quote(new_output_folder(spark, 'namespace'))}"
    )
    source_views = {table.name: f"{namespace}.{table.name}" for table in INPUT_TABLES}
    for table_name, view_name in source_views.items():
        spark.sql(
            f"CREATE VIEW {view_name} AS SELECT * FROM parquet.`{Folder(spark, input_folder).path(table_name)}.parquet`"
        )
    run_distribution(spark, source_views, namespace, terms, store_type=CatalogStore)
    return issue_statements(spark, namespace)


def cutoff_costs(
    spark: SparkSession, input_folder: str, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Return user and collector counts as of each candidate cutoff day, and the budget remaining after their grants."""
    history = HistoryPlan(spark, input_folder)
    raw = history.raw
    contracts = history.protocol_contracts
    legs = materialize(history.share_legs)
    stakes = materialize(
        staking.stake_events(history.events(staking.STAKE_EVENTS), legs, raw.deployment)
    )
    collectible_transfers = collectibles.get_collectible_transfers(
        raw.transfers, raw.deployment.collectible_token
    )
    user_deltas = cutoffs.compute_user_deltas(
        history.approaches(), legs, stakes, contracts
    )
    deltas = [
        user_deltas,
        cutoffs.compute_collector_deltas(collectible_transfers, contracts),
    ]
    return cutoffs.cutoff_costs(deltas, [raw.logs, raw.transfers, raw.traces], terms)


def payout_scenarios(
    spark: SparkSession, input_folder: str, output_folder: str | None = None
) -> DataFrame:
    """Compute the payouts for each of the three `SCENARIOS` for comparison."""
    folder = output_folder or new_output_folder(spark, "scenarios")
    return scenarios.store_scenarios(
        HistoryPlan(spark, input_folder, one_pass=True), SCENARIOS, folder
    )


def price_floor_sensitivity(
    spark: SparkSession, input_folder: str, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Compute each pool's reward at each price floor (the minimum hub liquidity required to price a token)."""
    return scenarios.pool_rewards_by_floor(
        Distribution.open(spark, input_folder, terms), PRICE_FLOORS
    )


def hex_amounts(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return each transfer's amount in whole tokens and in the hex format used to publish payouts."""
    amounts = get_in_range_transfers(
        RawLedger(spark, input_folder).transfers
    ).selectExpr(
        "block_number",
        "log_index",
        f"CAST(amount AS DOUBLE) / {double(UNITS_PER_COIN)} AS amount",
    )
    return payouts.with_hex_units(amounts, "amount", "amount_hex")


def claims_export(
    spark: SparkSession,
    input_folder: str,
    output_folder: str | None = None,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Export the payouts as numbered claim files with a manifest, then read back and return the claims."""
    hex_payouts = Distribution.open(spark, input_folder, terms).payouts_hex
    return publishing.export_claims(
        hex_payouts, output_folder or new_output_folder(spark, "claims")
    )


def claim_proofs(
    spark: SparkSession,
    input_folder: str,
    output_folder: str | None = None,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Return each claim with its Merkle proof against the root to be published."""
    hex_payouts = Distribution.open(spark, input_folder, terms).payouts_hex
    return publishing.publish_proofs(
        hex_payouts, output_folder or new_output_folder(spark, "proofs")
    )
