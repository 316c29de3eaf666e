"""Awkward input that all corpus operators must take. All of it is made up for the tests."""

from __future__ import annotations

from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.frames import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "Two  words\t",
    "It's 12:30, we'll say «élan» — 漢字 😀\r\nnext\x00line\x85\xa0end",
    "before<|endoftext|>after <s> </s>",
    "=" * 3000,
    " ".join(f"word{i % 7919}" for i in range(60_000)),
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id row rank run digest length key kept size shingles bucket pivot queue lot end ids score rule host path shape "
    "symbols gram salt content payload pre_token pieces uses tokens place segment shard block is_query quality"
).split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        *(
            f"'other' AS `{name}`"
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from (doc_id, text) rows, with the conflicting columns added."""
    return with_conflicting_columns(
        create_df(spark, "doc_id long, text string", rows).repartition(3)
    )


def run_sql(input_dir: str, table: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.register(table, pq.read_table(f"{input_dir}/{table}.parquet"))
        return connection.sql(sql).to_arrow_table()
