"""Entry points for running distribution stages individually or as a full pipeline.

Each stage writes its table and fails if it already exists. Stages that share an `output_folder` reuse upstream outputs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import suppress
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.functions.sql import quote
from tallyhouse.operators.ledger import LEDGER_ORDER, POSITION_KEY
from tallyhouse.plans.run import STAGES, run_distribution
from tallyhouse.sources.scratch import new_output_folder
from tallyhouse.sources.stages import StageStore
from tallyhouse.terms import Terms

_COLLECTIBLE_STAGES = (
    "collectible_redeemers",
    "collectible_holders",
    "collectible_users",
)


def _store(
    spark: SparkSession,
    input_folder: str,
    output_folder: str | None,
    *stages: str,
    reading: Sequence[str] = (),
    **options: Any,
) -> DataFrame:
    """Write `stages`, which must not exist yet, and return the last stage's table.

    Upstream stages listed in `reading` are written first if missing.
    """
    folder = output_folder or new_output_folder(spark, stages[-1])
    for stage in stages:
        StageStore(spark, folder).require_absent(stage)
    run = run_distribution(
        spark, input_folder, folder, stages=(*reading, *stages), resume=True, **options
    )
    return run.tables[stages[-1]]


def v1_pools(
    spark: SparkSession, input_folder: str, output_folder: str | None = None
) -> DataFrame:
    """Write the v1 pools and their tokens, decoded from the factory's creation logs."""
    return _store(spark, input_folder, output_folder, "v1_pools")


def v2_pools(
    spark: SparkSession, input_folder: str, output_folder: str | None = None
) -> DataFrame:
    """Write the v2 pools and their token pairs, decoded from the factory's creation logs."""
    return _store(spark, input_folder, output_folder, "v2_pools")


def v2_syncs(
    spark: SparkSession, input_folder: str, output_folder: str | None = None
) -> DataFrame:
    """Write every v2 pool reserve snapshot, identifying the hub token's side of the pair."""
    return _store(spark, input_folder, output_folder, "v2_syncs")


def v1_trades(
    spark: SparkSession, input_folder: str, output_folder: str | None = None
) -> DataFrame:
    """Write v1 pool purchases and liquidity changes, normalized to a common schema."""
    return _store(spark, input_folder, output_folder, "v1_trades")


def protocol_contracts(
    spark: SparkSession, input_folder: str, output_folder: str | None = None
) -> DataFrame:
    """Write the exchange's own pools, routers and factories, which must be excluded from payouts."""
    return _store(spark, input_folder, output_folder, "protocol_contracts")


def protocol_users(
    spark: SparkSession,
    input_folder: str,
    output_folder: str | None = None,
    terms: Terms | None = None,
) -> DataFrame:
    """Write the addresses that called the exchange, or sent it listed tokens or pool shares, before the cutoff."""
    return _store(spark, input_folder, output_folder, "protocol_users", terms=terms)


def valued_ledger(
    spark: SparkSession,
    input_folder: str,
    output_folder: str | None = None,
    terms: Terms | None = None,
) -> DataFrame:
    """Write the pool ledger with running supplies, balances and prices. Delta columns are stored but not returned."""
    ledger = _store(spark, input_folder, output_folder, "valued_ledger", terms=terms)
    state_cols = (
        "share_supply",
        "hub_balance",
        "linking_balance",
        "secondary_tokens",
        "price",
        "secondary_value",
    )
    return ledger.selectExpr(
        *LEDGER_ORDER, *POSITION_KEY, "event", "linking_token", *state_cols
    )


def position_credits(
    spark: SparkSession,
    input_folder: str,
    output_folder: str | None = None,
    terms: Terms | None = None,
) -> DataFrame:
    """Write the reward each position accrued between its share transfers, at a global rate of one unit per second."""
    return _store(
        spark,
        input_folder,
        output_folder,
        "position_credits",
        reading=["valued_ledger"],
        terms=terms,
    )


def provider_earnings(
    spark: SparkSession,
    input_folder: str,
    output_folder: str | None = None,
    terms: Terms | None = None,
) -> DataFrame:
    """Write each liquidity provider's reward units, after staking contract rewards are redistributed to stakers."""
    return _store(
        spark,
        input_folder,
        output_folder,
        "provider_earnings",
        reading=["position_credits"],
        terms=terms,
    )


def collectible_redeemers(
    spark: SparkSession,
    input_folder: str,
    output_folder: str | None = None,
    terms: Terms | None = None,
) -> DataFrame:
    """Write the addresses that burned any amount of the collectible token before the cutoff."""
    return _store(
        spark, input_folder, output_folder, "collectible_redeemers", terms=terms
    )


def collectible_holders(
    spark: SparkSession,
    input_folder: str,
    output_folder: str | None = None,
    terms: Terms | None = None,
) -> DataFrame:
    """Write the non-protocol addresses that hold at least one whole collectible token at the cutoff."""
    return _store(
        spark, input_folder, output_folder, "collectible_holders", terms=terms
    )


def collectible_users(
    spark: SparkSession,
    input_folder: str,
    output_folder: str | None = None,
    terms: Terms | None = None,
) -> DataFrame:
    """Write the addresses eligible for the collectible grant: the union of holders and redeemers."""
    return _store(spark, input_folder, output_folder, *_COLLECTIBLE_STAGES, terms=terms)


def address_payouts(
    spark: SparkSession,
    input_folder: str,
    output_folder: str | None = None,
    terms: Terms | None = None,
) -> DataFrame:
    """Write each address's allocation of the total reward, with its payout reasons."""
    return _store(spark, input_folder, output_folder, "address_payouts", terms=terms)


def payouts_hex(
    spark: SparkSession,
    input_folder: str,
    output_folder: str | None = None,
    terms: Terms | None = None,
) -> DataFrame:
    """Write the payouts with amounts truncated to six decimal places and hex-encoded in base units."""
    return _store(
        spark,
        input_folder,
        output_folder,
        "payouts_hex",
        reading=["address_payouts"],
        terms=terms,
    )


def payout_audit(
    spark: SparkSession,
    input_folder: str,
    output_folder: str | None = None,
    terms: Terms | None = None,
    expected_counts: Mapping[str, int] | None = None,
) -> DataFrame:
    """Run the nine data quality checks on the stored payouts and their upstream tables, and write the results."""
    audited_stages = (
        "protocol_contracts",
        "protocol_users",
        "provider_earnings",
        *_COLLECTIBLE_STAGES,
        "address_payouts",
    )
    options = {"terms": terms, "expected_counts": expected_counts}
    return _store(
        spark,
        input_folder,
        output_folder,
        "payout_audit",
        reading=audited_stages,
        **options,
    )


def distribution_run(
    spark: SparkSession,
    input_folder: str,
    output_folder: str | None = None,
    terms: Terms | None = None,
) -> DataFrame:
    """Write all fifteen stages and return the published payouts with an `audit_passed` flag."""
    run = run_distribution(
        spark,
        input_folder,
        output_folder or new_output_folder(spark, "distribution"),
        terms,
    )
    return run.tables["payouts_hex"].selectExpr(
        "*", f"{run.report_audit()} AS audit_passed"
    )


class _FailingStageStore(StageStore):
    """Simulates an application crash after the position_credits files are written but before they are published."""

    def _publish(self, stage: str, attempt: str, schema: StructType) -> None:
        if stage == "position_credits":
            raise InterruptedError(f"stopped while writing {stage}")
        super()._publish(stage, attempt, schema)


def distribution_resume(
    spark: SparkSession, input_folder: str, output_folder: str | None = None
) -> DataFrame:
    """Simulate a mid-stage failure, resume the run, and report each stage's row count and whether it was reused."""
    folder = output_folder or new_output_folder(spark, "distribution")
    with suppress(InterruptedError):
        run_distribution(
            spark, input_folder, folder, one_by_one=True, store_type=_FailingStageStore
        )
    run = run_distribution(spark, input_folder, folder, resume=True)
    stage_summaries = (
        run.tables[stage].selectExpr(
            f"{quote(stage)} AS stage",
            f"{stage in run.reused} AS reused",
            "count(*) AS row_count",
        )
        for stage in STAGES
    )
    return reduce(DataFrame.union, stage_summaries)
