"""Ingestion of ledger text exports into the Parquet tables that all other jobs read."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StringType, StructField, StructType

from tallyhouse.concurrency import map_concurrently
from tallyhouse.functions.sql import exprs, is_in, quote
from tallyhouse.functions.times import utc_month
from tallyhouse.sources.csv_lines import read_csv
from tallyhouse.sources.files import Folder
from tallyhouse.sources.schemas import (
    CALL_TRACES,
    EVENT_LOGS,
    TOKEN_TRANSFERS,
    InputTable,
)
from tallyhouse.sources.scratch import RAW_COMPRESSION, materialize, short_lived_tables

EXPORTED_TABLES = (EVENT_LOGS, TOKEN_TRANSFERS, CALL_TRACES)

# Logs have an array column and are exported as JSON Lines. The other tables are CSV with a header,
# where an empty field is null, "" is an empty string, and a quoted field may span lines.
EXPORT_FORMATS = {
    EVENT_LOGS.name: "json",
    TOKEN_TRANSFERS.name: "csv",
    CALL_TRACES.name: "csv",
}
FORMAT_OPTIONS = {
    "json": {"timeZone": "UTC"},
    "csv": {
        "timeZone": "UTC",
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}

# Jobs filter on these address columns. Sorting each file by them enables Parquet page skipping.
SORT_KEYS = {
    EVENT_LOGS.name: "address",
    TOKEN_TRANSFERS.name: "token_address",
    CALL_TRACES.name: "to_address",
}
# Target rows per range partition (about 200 MB of logs), which a task can sort and write without spilling.
RANGE_ROWS = 400_000

QUARANTINE_FOLDER = "quarantine"
_QUARANTINE_SCHEMA = "file STRING, line STRING"


def load_exports(
    spark: SparkSession, export_folder: str, output_folder: str
) -> dict[str, DataFrame]:
    """Append the files in `export_folder/<table>` to `output_folder/<table>.parquet` and return the stored tables.

    The tables are deduplicated and partitioned by block_month. Corrupt records are written to
    `output_folder/quarantine/<table>`. Loads are idempotent: only new rows are written, so a load
    can be rerun, overlap an earlier one, or resume after a failure. Files may be gzipped; each
    gzipped file is read by a single task.
    """

    def load_table(table: InputTable) -> DataFrame:
        parsed = read_export(spark, f"{export_folder}/{table.name}", table)
        output = Folder(spark, output_folder)
        _write_quarantine(parsed.filter("line IS NOT NULL"), output, table)
        return _append_new_rows(parsed.filter("line IS NULL"), output, table)

    with short_lived_tables(spark):
        return dict(
            zip(EXPORT_FORMATS, map_concurrently(spark, load_table, EXPORTED_TABLES))
        )


def read_export(spark: SparkSession, path: str, table: InputTable) -> DataFrame:
    """Read an export's declared columns, adding `file` and the corrupt record column `line` (null for valid rows)."""
    file_format = EXPORT_FORMATS[table.name]
    # By default Spark also reads a quoted empty field as null; a unique nullValue sentinel prevents that.
    options = FORMAT_OPTIONS[file_format] | {
        "columnNameOfCorruptRecord": "line",
        "nullValue": uuid4().hex,
    }
    if file_format == "csv":
        return read_csv(spark, path, table, options)
    schema = StructType([*table.schema, StructField("line", StringType())])
    missing_required = " OR ".join(f"{column} IS NULL" for column in table.required)
    parsed = spark.read.load(path, file_format, schema, **options).selectExpr(
        *table.schema.names,
        "_metadata.file_path AS file",
        f"coalesce(line, IF({missing_required}, to_json(struct({', '.join(table.schema.names)})), NULL)) AS line",
    )
    return materialize(parsed, RAW_COMPRESSION)


def summarize_by_month(df: DataFrame, table_name: str) -> DataFrame:
    """Compute a loaded table's monthly row count, block range and null count for reconciliation with the source."""
    null_count_expr = " + ".join(f"count_if({column} IS NULL)" for column in df.columns)
    return df.groupBy(*exprs(f"{quote(table_name)} AS table_name", "block_month")).agg(
        *exprs(
            "count(*) AS row_count",
            "min(block_number) AS first_block",
            "max(block_number) AS last_block",
            f"{null_count_expr} AS null_cells",
        )
    )


def _append_new_rows(df: DataFrame, output: Folder, table: InputTable) -> DataFrame:
    name = f"{table.name}.parquet"
    reader = df.sparkSession.read.schema(
        StructType([*table.schema, StructField("block_month", DateType())])
    )
    new_rows = df.selectExpr(*table.schema.names, f"{utc_month()} AS block_month")
    if output.exists(name):
        months = new_rows.selectExpr(
            "collect_set(CAST(block_month AS STRING))"
        ).first()[0]
        existing_rows = reader.parquet(output.path(name)).filter(
            is_in("block_month", months)
        )
        new_rows = new_rows.join(existing_rows, list(table.key), "left_anti")
    sorted_rows = _deduplicate_and_sort(
        new_rows, table, ranges=1 + df.count() // RANGE_ROWS
    )
    sorted_rows.write.parquet(
        output.path(name), "append", "block_month", RAW_COMPRESSION
    )
    return reader.parquet(output.path(name))


def _deduplicate_and_sort(df: DataFrame, table: InputTable, ranges: int) -> DataFrame:
    """Range-partition rows evenly by block, deduplicate them, and sort each partition for writing.

    Duplicates are adjacent within the same partition, so dropping them needs no extra shuffle or sort.
    """
    sort_columns = ("block_month", SORT_KEYS[table.name], "block_number")
    dedup_columns = ", ".join(dict.fromkeys([*sort_columns, *df.columns]))
    return (
        df.repartitionByRange(
            ranges, *dict.fromkeys(["block_month", "block_number", *table.key])
        )
        .selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY {dedup_columns} ORDER BY block_number) AS copy",
        )
        .filter("copy = 1")
        .drop("copy")
        .sortWithinPartitions(*sort_columns)
    )


def _write_quarantine(
    corrupt_records: DataFrame, output: Folder, table: InputTable
) -> None:
    name = f"{QUARANTINE_FOLDER}/{table.name}"
    lines = corrupt_records.selectExpr("file", "line")
    if output.exists(name):
        existing_lines = lines.sparkSession.read.schema(_QUARANTINE_SCHEMA).parquet(
            output.path(name)
        )
        lines = lines.join(existing_lines, ["file", "line"], "left_anti")
        if lines.isEmpty():
            return
    lines.write.parquet(output.path(name), "append")
