"""Tests for loading text exports. The edge-case values and malformed lines are synthetic."""

from __future__ import annotations

import gzip
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tallyhouse import cli
from tallyhouse.sources import exports
from tallyhouse.sources.raw import RawLedger, SchemaError, read_table
from tallyhouse.sources.schemas import TOKEN_TRANSFERS
from tests.awkward import build_edge_case_chain
from tests.chain import HUB
from tests.frames import collect_dict

EDGE_CASE_STRINGS = [
    "",
    " padded ",
    'say "hi"',
    '""',
    "a,b",
    "back\\slash\\",
    "\\N",
    "null",
    "two\nlines",
    "a\r\nb",
    "#",
]
MALFORMED_LINES = {
    "event_logs": ['{"block_number": 1, "log_index"', '{"block_number": "one"}', "{}"],
    "token_transfers": ["1,2", "one,2,2020-05-01T00:00:00Z,0x,0x,0x,0x,1"],
    "call_traces": ["t,1,yesterday,,,call,call,,,0,1"],
}


def collect_row_counts(df):
    return Counter(map(repr, df.collect()))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Return a directory with the `source` tables, their `exports` plus malformed lines, and the `loaded` tables."""
    root = tmp_path_factory.mktemp("exports")
    chain = (
        build_edge_case_chain()
        .emit(HUB, "Sync", *range(1000))
        .call(HUB, HUB, value=10**38 - 1)
    )
    for text in EDGE_CASE_STRINGS:
        chain.transfer(HUB, text, None, text).call(None, None, trace_id=text)
    source_dir = chain.write(root / "source")
    for table in exports.EXPORTED_TABLES:
        text_format = exports.EXPORT_FORMATS[table.name]
        path = root / "exports" / table.name
        writer = read_table(spark, source_dir, table).write.options(
            **exports.FORMAT_OPTIONS[text_format]
        )
        writer.save(str(path), text_format)
        header = [",".join(table.schema.names)] if text_format == "csv" else []
        (path / "broken").write_text(
            "\n".join([*header, *MALFORMED_LINES[table.name]]) + "\n"
        )
    exports.load_exports(spark, str(root / "exports"), str(root / "loaded"))
    return root


@pytest.mark.parametrize("table", exports.EXPORTED_TABLES, ids=lambda table: table.name)
def test_load_preserves_values_and_deduplicates_rows(spark, folder, table):
    source_df, loaded_df = (
        read_table(spark, str(folder / name), table) for name in ("source", "loaded")
    )
    assert collect_row_counts(loaded_df) == collect_row_counts(source_df.distinct())
    assert (
        folder / "loaded" / f"{table.name}.parquet" / "block_month=2020-05-01"
    ).is_dir()


@pytest.mark.parametrize("table_name, key", exports.SORT_KEYS.items())
def test_files_are_sorted_by_address_filter_column(folder, table_name, key):
    files = list((folder / "loaded" / f"{table_name}.parquet").glob("*/*.parquet"))
    columns = [
        pq.ParquetFile(file).read([key])[key].drop_null().to_pylist() for file in files
    ]
    assert any(len(set(column)) > 1 for column in columns)
    assert all(column == sorted(column) for column in columns)


@pytest.mark.parametrize("table_name", MALFORMED_LINES)
def test_malformed_lines_are_quarantined(spark, folder, table_name):
    quarantine_df = spark.read.parquet(
        str(folder / "loaded" / exports.QUARANTINE_FOLDER / table_name)
    )
    assert sorted(row.line.strip() for row in quarantine_df.collect()) == sorted(
        MALFORMED_LINES[table_name]
    )


def test_load_is_idempotent(spark, folder):
    files = set((folder / "loaded").rglob("part-*"))
    assert cli.main(["load", str(folder / "exports"), str(folder / "loaded")]) == 0
    assert set((folder / "loaded").rglob("part-*")) == files


def test_loaded_tables_are_readable_as_raw_ledger(spark, folder):
    source, loaded = (
        RawLedger(spark, str(folder / name)) for name in ("source", "loaded")
    )
    assert loaded.logs.columns == source.logs.columns


def test_truncated_lines_do_not_affect_other_records_in_split_file(spark, tmp_path):
    def format_line(block_number, value):
        return f"{block_number},0,2020-05-01T00:00:00Z,0x,0x,0x,0x,{value}"

    values = {
        number: f"first\n{number}\n\nlast" if number % 3 == 0 else str(number)
        for number in range(1000)
    }
    lines = [format_line(number, f'"{value}"') for number, value in values.items()]
    truncated = [format_line(-1, '"never closed'), format_line(-2, '"')]
    header = ",".join(TOKEN_TRANSFERS.schema.names)
    text = "\r\n".join(
        [header, *lines[:10], truncated[0], *lines[10:900], truncated[1], *lines[900:]]
    )
    (tmp_path / "transfers.csv").write_bytes(text.encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    result_df = exports.read_export(session, str(tmp_path), TOKEN_TRANSFERS)
    assert (
        collect_dict(result_df.filter("line IS NULL"), "block_number", "value")
        == values
    )
    assert (
        sorted(
            row.line.strip() for row in result_df.filter("line IS NOT NULL").collect()
        )
        == truncated
    )
    assert len(result_df.inputFiles()) > 10


def test_load_shuffles_and_sorts_once_and_compresses_with_zstd(
    spark, folder, tmp_path, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, path, *args, **options):
        if path.endswith(".parquet"):
            plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    exports.load_exports(spark, str(folder / "exports"), str(tmp_path))
    assert [re.findall(r"- (Exchange|Sort) ", plan) for plan in plans] == [
        ["Sort", "Exchange"]
    ] * 3
    files = tmp_path.glob("*.parquet/*/*.parquet")
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"ZSTD"}


def test_skewed_block_is_range_partitioned_and_deduplicated_across_gzip_files(
    spark, tmp_path, monkeypatch
):
    rows = [(index, "1") for index in range(600)] + [
        (7, "another value under the same key")
    ]
    lines = [
        f"1,{index},2020-05-01T00:00:00Z,0x,0x,0x,0x,{value}" for index, value in rows
    ]
    for table in exports.EXPORTED_TABLES:
        (tmp_path / "exports" / table.name).mkdir(parents=True)
    for name, file_lines in {"all": lines, "repeats": lines[::-2]}.items():
        text = "\n".join([",".join(TOKEN_TRANSFERS.schema.names), *file_lines])
        (tmp_path / "exports" / "token_transfers" / f"{name}.csv.gz").write_bytes(
            gzip.compress(text.encode())
        )
    monkeypatch.setattr(exports, "RANGE_ROWS", 100)
    loaded = exports.load_exports(
        spark, str(tmp_path / "exports"), str(tmp_path / "loaded")
    )
    assert sorted(
        map(tuple, loaded["token_transfers"].select("log_index", "value").collect())
    ) == sorted(rows)
    files = (tmp_path / "loaded" / "token_transfers.parquet").glob("*/*.parquet")
    assert max(pq.read_metadata(file).num_rows for file in files) <= 100


def test_rejects_file_with_mismatched_header(spark, tmp_path):
    (tmp_path / "transfers.csv").write_text(
        ",".join(reversed(TOKEN_TRANSFERS.schema.names))
    )
    with pytest.raises(SchemaError, match="header"):
        exports.read_export(spark, str(tmp_path), TOKEN_TRANSFERS)
