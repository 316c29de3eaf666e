"""Access to a ledger's input tables from a Parquet folder, a catalog, or caller-supplied DataFrames."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.concurrency import Lazy, get_concurrently, once
from tallyhouse.functions.times import is_before
from tallyhouse.sources import schemas
from tallyhouse.sources.schemas import InputTable
from tallyhouse.sources.settings import (
    Deployment,
    EventLayout,
    load_deployment,
    load_layouts,
)

# A folder of `<table>.parquet` files or folders, or a mapping from each table to a catalog name or DataFrame.
LedgerSource = str | Mapping[str, str | DataFrame]


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input table or has the wrong type."""


def read_table(spark: SparkSession, folder: str, table: InputTable) -> DataFrame:
    """Read an input table with its declared schema, ignoring extra columns, including partition columns."""
    return (
        spark.read.schema(table.schema)
        .parquet(f"{folder}/{table.name}.parquet")
        .selectExpr(*table.schema.names)
    )


def check_schema(df: DataFrame, table: InputTable) -> None:
    """Raise `SchemaError` on missing columns or type mismatches; Spark would read a missing column as nulls."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in table.schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"{table.name}: {'; '.join(mismatches)}")


def describe_source(source: LedgerSource) -> dict[str, object]:
    """Describe a ledger source as serializable run metadata. DataFrames have no name and are recorded as None."""
    if isinstance(source, Mapping):
        return {
            "input_tables": {
                table: name if isinstance(name, str) else None
                for table, name in source.items()
            }
        }
    return {"input_folder": str(source).rstrip("/")}


class RawLedger(Lazy):
    """The raw tables and settings of a ledger, each loaded and validated on first access."""

    def __init__(self, spark: SparkSession, source: LedgerSource) -> None:
        super().__init__()
        self.spark = spark
        self.source = source

    @once
    def logs(self) -> DataFrame:
        """One row per event emitted by any contract. May contain duplicates."""
        return self._open(schemas.EVENT_LOGS).selectExpr(
            *schemas.EVENT_LOGS.schema.names
        )

    @once
    def transfers(self) -> DataFrame:
        """One row per transfer of any token. May contain duplicates."""
        return self._transfers.selectExpr(*schemas.TOKEN_TRANSFERS.schema.names)

    @once
    def traces(self) -> DataFrame:
        """One row per call, contract creation or block reward. May contain duplicates."""
        return self._traces.selectExpr(*schemas.CALL_TRACES.schema.names)

    def transfers_before(self, cutoff: datetime) -> DataFrame:
        """Return transfers strictly before `cutoff`, pruning later `block_month` partitions."""
        return _filter_before_cutoff(self._transfers, cutoff).selectExpr(
            *schemas.TOKEN_TRANSFERS.schema.names
        )

    def traces_before(self, cutoff: datetime) -> DataFrame:
        """Return traces strictly before `cutoff`, pruning later `block_month` partitions."""
        return _filter_before_cutoff(self._traces, cutoff).selectExpr(
            *schemas.CALL_TRACES.schema.names
        )

    @once
    def layouts(self) -> list[EventLayout]:
        """The ABI layouts of the known events."""
        return load_layouts(
            self._open(schemas.EVENT_ABIS).selectExpr(*schemas.EVENT_ABIS.schema.names)
        )

    @once
    def deployment(self) -> Deployment:
        """The exchange's contract addresses."""
        return load_deployment(
            self._open(schemas.KNOWN_ADDRESSES).selectExpr(
                *schemas.KNOWN_ADDRESSES.schema.names
            )
        )

    def check(self) -> None:
        """Open and validate all five tables up front, so that a long job fails fast if one is invalid."""
        get_concurrently(
            self.spark, self, "logs", "transfers", "traces", "layouts", "deployment"
        )

    @once
    def _transfers(self) -> DataFrame:
        return self._open(schemas.TOKEN_TRANSFERS)

    @once
    def _traces(self) -> DataFrame:
        return self._open(schemas.CALL_TRACES)

    def _open(self, table: InputTable) -> DataFrame:
        """Read a table and validate its schema, keeping its partition columns."""
        if isinstance(self.source, Mapping):
            name_or_df = self.source[table.name]
            check_schema(
                df := (
                    self.spark.table(name_or_df)
                    if isinstance(name_or_df, str)
                    else name_or_df
                ),
                table,
            )
            return df
        path = f"{self.source}/{table.name}.parquet"
        check_schema(self.spark.read.parquet(path), table)
        return self.spark.read.schema(table.schema).parquet(path)


def _filter_before_cutoff(df: DataFrame, cutoff: datetime) -> DataFrame:
    if ("block_month", "date") in df.dtypes:
        df = df.filter(
            f"block_month <= DATE '{(cutoff - timedelta(microseconds=1)).astimezone(UTC):%Y-%m-%d}'"
        )
    return df.filter(is_before(cutoff))
