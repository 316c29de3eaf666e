"""Merge updates into stored balances and payout lists without a full rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.sql import double
from tallyhouse.operators.balances import add_up_balances
from tallyhouse.operators.transfers import compute_net_flows
from tallyhouse.sources.stages import StageStore
from tallyhouse.sources.versioned import VersionedTable

# Payouts are published to six decimals, so smaller differences are treated as unchanged.
CHANGE_TOLERANCE = 0.000001


class BalanceStore:
    """Stores non-zero balances by token and address in `path`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "token_address STRING, address STRING, balance DECIMAL(38,0)"
        self.table = VersionedTable(spark, path, schema, combine=add_up_balances)

    def apply(self, batch_id: str, transfers: DataFrame) -> None:
        """Apply a batch of raw transfers, skipping it if already applied. Batches must not overlap."""
        self.table.commit(
            batch_id, compute_net_flows(transfers).withColumnRenamed("net", "balance")
        )


class PayoutStore:
    """Stores the current payout list in `path/payouts` and each revision's changelog in `path/changes`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(
            spark, f"{path}/payouts", "address STRING, earnings DOUBLE, reasons STRING"
        )
        self._changes = StageStore(spark, f"{path}/changes")

    def merge(self, revision: str, payouts: DataFrame) -> DataFrame:
        """Replace the stored list with `payouts` and return the changelog. Already applied revisions are skipped."""
        if self._changes.is_complete(revision):
            changes = self._changes.read(revision)
        else:
            self._changes.set_aside_if_unfinished(revision)
            changes = self._changes.write(
                revision, diff_payouts(self.table.read(), payouts)
            )
        merged_payouts = changes.filter("change != 'delete'").selectExpr(
            "address", "new_earnings AS earnings", "new_reasons AS reasons"
        )
        self.table.commit(revision, merged_payouts, overwrite=True)
        return changes


def diff_payouts(old_payouts: DataFrame, new_payouts: DataFrame) -> DataFrame:
    """Return old and new values for each address in either list, labeled 'insert', 'delete', 'keep' or 'update'."""
    return (
        old_payouts.selectExpr(
            "address", "earnings AS old_earnings", "reasons AS old_reasons"
        )
        .join(
            new_payouts.selectExpr(
                "address", "earnings AS new_earnings", "reasons AS new_reasons"
            ),
            "address",
            "full",
        )
        .selectExpr(
            "address",
            f"""CASE WHEN old_reasons IS NULL THEN 'insert'
                     WHEN new_reasons IS NULL THEN 'delete'
                     WHEN old_reasons = new_reasons
                          AND abs(new_earnings - old_earnings) <= {double(CHANGE_TOLERANCE)} THEN 'keep'
                     ELSE 'update' END AS change""",
            "old_earnings",
            "new_earnings",
            "old_reasons",
            "new_reasons",
        )
    )
