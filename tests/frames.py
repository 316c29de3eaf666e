"""Helpers for creating and collecting small DataFrames."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from `rows`. Using Arrow keeps the data in the JVM, with known size statistics."""
    schema = StructType.fromDDL(schema_ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def collect_dict(df: DataFrame, key_expr: str, value_expr: str) -> dict:
    pairs = collect_tuples(df.selectExpr(key_expr, value_expr))
    assert len(dict(pairs)) == len(pairs), f"{key_expr} is not unique"
    return dict(pairs)
