"""Queries for each transformation step from raw logs and transfers to the priced pool ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import decode, ledger, linking
from tallyhouse.plans.distribution import Distribution
from tallyhouse.plans.history import HistoryPlan
from tallyhouse.sources.raw import RawLedger
from tallyhouse.terms import DEFAULT_TERMS, Terms


def decoded_fields(spark: SparkSession, input_folder: str) -> DataFrame:
    """Decode every input field of each known event log as a string, including 256-bit numbers and bytes."""
    raw = RawLedger(spark, input_folder)
    return decode.decoded_fields(raw.logs, raw.layouts).drop("block_timestamp")


def share_legs(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return a debit row and a credit row for each transfer of pool shares."""
    return HistoryPlan(spark, input_folder).share_legs.selectExpr(
        "block_number",
        "log_index",
        "leg",
        "block_timestamp",
        "pool",
        "address",
        "share_delta",
    )


def overflowing_pools(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return pools excluded from valuation because a reserve exceeded the supported precision at some point."""
    return HistoryPlan(spark, input_folder).overflowing_pools


def sync_deltas(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return the reserve snapshots of v2 pools as signed deltas."""
    return HistoryPlan(spark, input_folder).sync_deltas.drop("token0", "token1")


def v1_flows(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return the signed coin flow of each v1 trade and the pool's resulting coin reserve."""
    history = HistoryPlan(spark, input_folder)
    return ledger.with_coin_reserve(history.coin_flows)


def pool_ledger(
    spark: SparkSession, input_folder: str, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Return the trades, reserve changes and share movements of all pools before the cutoff as signed deltas."""
    return Distribution.open(spark, input_folder, terms).pool_ledger.drop(
        "supply_delta"
    )


def closing_rows(
    spark: SparkSession, input_folder: str, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Return a closing row for each position at the ledger's latest timestamp."""
    ledger_rows = Distribution.open(spark, input_folder, terms).pool_ledger
    return ledger.build_closing_rows(
        ledger_rows, ledger.max_ledger_timestamp(ledger_rows)
    )


def linking_tokens(
    spark: SparkSession, input_folder: str, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Return the token used to value each pool's liquidity."""
    plan = Distribution.open(spark, input_folder, terms)
    return linking.linking_tokens(
        plan.pool_ledger, plan.secondary_links, plan.history.hub_token
    )


def token_prices(
    spark: SparkSession, input_folder: str, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Return each token's price history in hub units: zero while hub liquidity is too low, null for prices >= 10^29."""
    return (
        HistoryPlan(spark, input_folder)
        .token_prices(terms.price_floor_coins)
        .drop("unit_price")
    )
