"""Low-cost approximate queries for sizing a distribution before running it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.history import HistoryPlan
from tallyhouse.reports import estimates
from tallyhouse.sources.raw import RawLedger
from tallyhouse.sources.scratch import new_output_folder
from tallyhouse.sources.stages import StageStore
from tallyhouse.terms import DEFAULT_TERMS, Terms


def approx_contract_callers(
    spark: SparkSession, input_folder: str, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Estimate the distinct caller count before the cutoff, per exchange contract and overall."""
    history = HistoryPlan(spark, input_folder)
    return estimates.estimate_contract_callers(
        history.raw.traces_before(terms.cutoff), history.protocol_contracts
    )


def approx_rolling_senders(
    spark: SparkSession, input_folder: str, output_folder: str | None = None
) -> DataFrame:
    """Estimate the distinct token sender count over a rolling 30-day window, using persisted daily sketches."""
    store = StageStore(spark, output_folder or new_output_folder(spark, "senders"))
    sketches = estimates.build_daily_sender_sketches(
        RawLedger(spark, input_folder).transfers
    )
    return estimates.estimate_rolling_senders(store.write("daily_senders", sketches))


def approx_transfer_quantiles(spark: SparkSession, input_folder: str) -> DataFrame:
    """Estimate transfer amount quantiles per token, for choosing holder and dust thresholds."""
    return estimates.estimate_transfer_quantiles(
        RawLedger(spark, input_folder).transfers
    )


def approx_hot_emitters(spark: SparkSession, input_folder: str) -> DataFrame:
    """Estimate which contracts emit at least 1% of all raw logs."""
    return estimates.estimate_frequent_emitters(RawLedger(spark, input_folder).logs)
