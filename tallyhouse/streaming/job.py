"""Base class and shared utilities for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse.functions.sql import exprs
from tallyhouse.functions.times import utc_month
from tallyhouse.plans.distribution import Distribution
from tallyhouse.sources.schemas import CALL_TRACES, EVENT_LOGS, TOKEN_TRANSFERS
from tallyhouse.sources.scratch import short_lived_tables
from tallyhouse.sources.versioned import VersionedTable

CHAIN_POSITION_SCHEMA = (
    "block_number BIGINT, log_index BIGINT, block_timestamp TIMESTAMP"
)

# Maps each landing folder for Parquet files to the source tables it receives.
INBOXES = {
    "event_logs": (EVENT_LOGS,),
    "token_transfers": (TOKEN_TRANSFERS,),
    "call_traces": (CALL_TRACES,),
    "block_ranges": (EVENT_LOGS, TOKEN_TRANSFERS),
}

# By default Spark ignores files over a week older than the newest one, which would skip backfills moved in by rename.
_MAX_FILE_AGE = "1000000d"


def read_inbox(spark: SparkSession, inbox_folder: str, inbox: str) -> DataFrame:
    """Stream Parquet files recursively from an inbox, using the merged declared schemas of its tables."""
    fields = {field.name: field for table in INBOXES[inbox] for field in table.schema}
    reader = spark.readStream.schema(StructType(list(fields.values()))).option(
        "maxFileAge", _MAX_FILE_AGE
    )
    return reader.parquet(f"{inbox_folder}/{inbox}", recursiveFileLookup=True)


def build_changelog(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Build a changelog replacing `existing_df` with `new_df`. `entered` is 1 for inserts and -1 for retractions."""
    return new_df.selectExpr("*", "1L AS entered").union(
        existing_df.selectExpr(*new_df.columns, "-entered")
    )


def net_entries(changes: DataFrame) -> DataFrame:
    """Consolidate a changelog, dropping inserts and retractions that cancel out."""
    data_columns = changes.drop("entered").columns
    return (
        changes.groupBy(*data_columns)
        .agg(*exprs("sum(entered) AS entered"))
        .filter("entered != 0")
    )


@dataclass(frozen=True)
class JobFolder:
    """Storage location for a job's checkpoint and tables.

    `period` maps a timestamp to its partition date. Each batch reads the partitions it affects,
    so prefer `utc_day` for a high-volume ledger.
    """

    spark: SparkSession
    path: str
    period: Callable[[str], str] = utc_month

    def table(
        self,
        name: str,
        schema: str,
        timestamp_column: str | None = None,
        combine: Callable[[DataFrame], DataFrame] | None = None,
        key: str | None = None,
    ) -> VersionedTable:
        """Open a job table, optionally partitioned by the period of `timestamp_column` or sorted for `key` lookups."""
        partition_by = self.period(timestamp_column) if timestamp_column else None
        return VersionedTable(
            self.spark, f"{self.path}/{name}", schema, partition_by, combine, key
        )


class StreamJob(ABC):
    """Base class for streaming jobs that write to versioned tables.

    On restart, Spark replays the unfinished batch with the same ID, and tables that have already
    committed it skip it. A job can therefore be safely stopped and restarted at any point.
    `plan` provides the configuration and static tables; a job builds only the tables it uses.
    """

    inboxes: tuple[str, ...] = ("event_logs",)

    def __init__(self, folder: JobFolder, plan: Distribution) -> None:
        self.folder = folder
        self.plan = plan
        self.history = plan.history
        self.raw = plan.raw

    @abstractmethod
    def select(self, *streams: DataFrame) -> DataFrame:
        """Filter and combine the input streams into a single stream. This step is stateless."""

    @abstractmethod
    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        """Update the job's tables with one micro-batch of selected rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result for all data processed so far."""

    def start(self, inbox_folder: str, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every` (e.g. '1 minute'), or process available files and stop."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.select(
                *(
                    read_inbox(self.folder.spark, inbox_folder, inbox)
                    for inbox in self.inboxes
                )
            )
            .writeStream.foreachBatch(self._on_batch)
            .option("checkpointLocation", f"{self.folder.path}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_tables(self.folder.spark):
            self.apply(str(batch_id), batch_df)
