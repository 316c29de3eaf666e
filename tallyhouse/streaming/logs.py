"""Streaming job for decoding event logs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.concurrency import map_concurrently
from tallyhouse.functions.sql import exprs
from tallyhouse.functions.times import utc_day
from tallyhouse.operators import decode
from tallyhouse.plans.distribution import Distribution
from tallyhouse.sources.schemas import CHAIN_ORDER, EVENT_LOGS
from tallyhouse.streaming.job import CHAIN_POSITION_SCHEMA, JobFolder, StreamJob


class LogDecoder(StreamJob):
    """Deduplicates and decodes logs with a known signature into `decoded`, storing malformed ones in `quarantine`."""

    def __init__(self, folder: JobFolder, plan: Distribution) -> None:
        super().__init__(folder, plan)
        inputs_ddl = "inputs ARRAY<STRUCT<input_name STRING, input_value STRING>>"
        self.decoded = folder.table(
            "decoded",
            f"{CHAIN_POSITION_SCHEMA}, address STRING, event_name STRING, {inputs_ddl}",
            "block_timestamp",
        )
        self.quarantine = folder.table(
            "quarantine",
            f"{EVENT_LOGS.schema.toDDL()}, event_name STRING, defect STRING",
            "block_timestamp",
        )

    def select(self, logs_df: DataFrame) -> DataFrame:
        return decode.classify_logs(logs_df, self.raw.layouts).filter(
            "event_name IS NOT NULL"
        )

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        df_by_table = {
            self.decoded: decode.with_decoded_inputs(
                decode.filter_decodable_logs(batch_df), self.raw.layouts
            ),
            self.quarantine: batch_df.filter("defect IS NOT NULL"),
        }
        map_concurrently(
            batch_df.sparkSession,
            lambda table: table.insert_new(batch_id, df_by_table[table], CHAIN_ORDER),
            df_by_table,
        )

    def result(self) -> DataFrame:
        """Return decoded and quarantined log counts per day and event."""
        group_exprs = (f"{utc_day()} AS log_day", "event_name")
        return (
            self.decoded.read()
            .selectExpr(*group_exprs, "true AS decoded")
            .union(self.quarantine.read().selectExpr(*group_exprs, "false"))
            .groupBy("log_day", "event_name")
            .agg(
                *exprs(
                    "count_if(decoded) AS decoded_logs",
                    "count_if(NOT decoded) AS quarantined_logs",
                )
            )
        )
