"""Run and persist the stages of a distribution, or resume an interrupted run."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.concurrency import map_concurrently
from tallyhouse.plans.distribution import Distribution
from tallyhouse.plans.history import HistoryPlan
from tallyhouse.sources.raw import LedgerSource, describe_source
from tallyhouse.sources.scratch import short_lived_tables
from tallyhouse.sources.stages import StageStore
from tallyhouse.terms import Terms

log = logging.getLogger(__name__)

HISTORY_STAGES = ("v1_pools", "v2_pools", "v2_syncs", "v1_trades", "protocol_contracts")
STAGES = (
    *HISTORY_STAGES,
    "protocol_users",
    "valued_ledger",
    "position_credits",
    "provider_earnings",
    "collectible_redeemers",
    "collectible_holders",
    "collectible_users",
    "address_payouts",
    "payouts_hex",
    "payout_audit",
)
# Stages that depend on the pool ledger, and therefore on multiple log types.
_LEDGER_STAGES = {
    "valued_ledger",
    "position_credits",
    "provider_earnings",
    "address_payouts",
    "payout_audit",
}


@dataclass(frozen=True)
class RunResult:
    """A run's persisted tables by stage name, and the stages reused from a previous attempt."""

    tables: Mapping[str, DataFrame]
    reused: frozenset[str]

    def report_audit(self) -> bool:
        """Log each stored audit check and return whether all of them passed."""
        checks = self.tables["payout_audit"].collect()
        for check in checks:
            level, status = (
                (logging.INFO, "passed")
                if check.passes
                else (logging.WARNING, "FAILED")
            )
            log.log(
                level, "audit %s %s with %s", check.test_case, status, check.test_value
            )
        return all(check.passes for check in checks)


def run_distribution(
    spark: SparkSession,
    source: LedgerSource,
    output_path: str,
    terms: Terms | None = None,
    *,
    stages: Sequence[str] = STAGES,
    expected_counts: Mapping[str, int] | None = None,
    resume: bool = False,
    one_by_one: bool = False,
    store_type: type[StageStore] = StageStore,
) -> RunResult:
    """Build and persist `stages`, with each reading the persisted output of its upstream stages.

    Unless `resume` is set, none of `stages` may exist yet. Completed stages in `output_path` are
    reused unchanged, provided that they were built with the same parameters.
    Independent stages run concurrently unless `one_by_one` is set.
    """
    if unknown := set(stages) - set(STAGES):
        raise ValueError(f"no such stage: {', '.join(sorted(unknown))}")
    terms = terms or Terms()
    store = store_type(
        spark,
        output_path,
        terms.as_json() | describe_source(source),
        {"payout_audit": {"expected_counts": dict(expected_counts or {})}},
    )
    for name in stages:
        if resume:
            store.set_aside_if_unfinished(name)
        else:
            store.require_absent(name)
    completed = {name: store.read(name) for name in STAGES if store.is_complete(name)}
    pending = [name for name in STAGES if name in stages and name not in completed]

    with short_lived_tables(spark):
        one_pass = "valued_ledger" not in completed and not _LEDGER_STAGES.isdisjoint(
            pending
        )
        history = HistoryPlan(spark, source, store, {*completed, *pending}, one_pass)
        distribution = Distribution(history, terms, expected_counts)
        if pending and set(stages) == set(STAGES):
            distribution.raw.check()
        build = partial(_build_stage, distribution)
        new_tables = (
            list(map(build, pending))
            if one_by_one
            else map_concurrently(spark, build, pending)
        )
    return RunResult(completed | dict(zip(pending, new_tables)), frozenset(completed))


def _build_stage(distribution: Distribution, name: str) -> DataFrame:
    table = getattr(
        distribution.history if name in HISTORY_STAGES else distribution, name
    )
    log.info("stored %s", name)
    return table
