"""Line-based CSV reader that keeps files splittable and isolates truncated lines.

Spark's multiline mode reads each file in a single task, and an unclosed quote corrupts subsequent
rows. This reader first parses every line that is a complete row. Only the few remaining lines are
sorted into file order to reassemble rows with line breaks inside a quoted value.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.sql import exprs, quote
from tallyhouse.operators.scan import RunningSum, with_running_aggregates
from tallyhouse.sources.raw import SchemaError
from tallyhouse.sources.schemas import InputTable
from tallyhouse.sources.scratch import RAW_COMPRESSION, materialize

# If a multiline row would exceed this size, each of its lines is treated as a separate corrupt record.
MAX_ROW_BYTES = 64 << 20

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\n]*+)'
_LINE_WITHOUT_CR = r"regexp_replace(line, r'\r\z', '')"


def read_csv(
    spark: SparkSession, path: str, table: InputTable, options: Mapping[str, object]
) -> DataFrame:
    """Read CSV files with a header, adding `file` and the corrupt record column `line` (null for valid rows)."""
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS nth",
        "value AS line",
    )
    parsed = materialize(_parse_lines(lines, table, options), RAW_COMPRESSION)
    unparsed = materialize(_number_unparsed_lines(parsed, table))
    multiline = materialize(
        _parse_lines(_build_multiline_candidates(unparsed), table, options).filter(
            "line IS NULL"
        )
    )
    corrupt = unparsed.join(
        multiline.selectExpr("file", "explode(numbers) AS number"),
        ["file", "number"],
        "left_anti",
    )
    columns = (*table.schema.names, "file", "line")
    return (
        parsed.filter("line IS NULL")
        .select(*columns)
        .union(multiline.select(*columns))
        .unionByName(
            corrupt.filter(f"{_LINE_WITHOUT_CR} != ''").drop("number"),
            allowMissingColumns=True,
        )
    )


def _parse_lines(
    lines: DataFrame, table: InputTable, options: Mapping[str, object]
) -> DataFrame:
    """Parse `line` into the table's columns and set it to null where it is a complete, valid row."""
    options_sql = ", ".join(
        f"{quote(name)}, {quote(str(value))}" for name, value in options.items()
    )
    schema = quote(f"{table.schema.toDDL()}, line STRING")
    row_pattern = quote(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(table.schema) - 1}}}\z"
    )
    has_required = " AND ".join(
        f"row.{column} IS NOT NULL" for column in table.required
    )
    return lines.selectExpr(
        "*", f"from_csv({_LINE_WITHOUT_CR}, {schema}, map({options_sql})) AS row"
    ).selectExpr(
        "* EXCEPT (row, line)",
        *(f"row.{column}" for column in table.schema.names),
        f"IF(row.line IS NULL AND {has_required} AND {_LINE_WITHOUT_CR} RLIKE {row_pattern}, NULL, line) AS line",
    )


def _number_unparsed_lines(parsed: DataFrame, table: InputTable) -> DataFrame:
    """Validate each file's header and return the other unparsed lines with their line `number` in the file."""
    splits = materialize(
        parsed.groupBy("file", "split")
        .agg(*exprs("min(nth) AS first", "count(*) AS lines"))
        .selectExpr(
            "file",
            "split",
            "sum(lines) OVER (PARTITION BY file ORDER BY split) - lines - first AS shift",
        )
    )
    unparsed = parsed.filter("line IS NOT NULL").join(splits, ["file", "split"])
    unparsed = unparsed.selectExpr("file", "nth + shift AS number", "line")
    is_header = f"translate(line, {quote('"\r\ufeff')}, '') = {quote(','.join(table.schema.names))}"
    if invalid_split := splits.join(
        unparsed.filter(f"number = 0 AND {is_header}"), "file", "left_anti"
    ).first():
        raise SchemaError(
            f"{invalid_split.file} does not start with the header of {table.name}"
        )
    return unparsed.filter("number > 0")


def _build_multiline_candidates(lines: DataFrame) -> DataFrame:
    """Concatenate consecutive lines, from one with an odd quote count through the next, into a single `line`."""
    flagged = lines.selectExpr(
        "*", """(length(line) - length(replace(line, '"'))) % 2 AS odd"""
    )
    # A line with an odd quote count may either end one row or start the next.
    grouped = with_running_aggregates(
        flagged, ["file"], ["number"], like=lines, seen=RunningSum("odd")
    ).selectExpr("*", "explode(sequence(seen - odd, seen)) AS stretch")
    is_complete = f"""sum(odd) = 2 AND count(*) = max(number) - min(number) + 1
        AND sum(octet_length(line) + 1) <= {MAX_ROW_BYTES} AS closed"""
    complete_groups = (
        grouped.groupBy("file", "stretch").agg(*exprs(is_complete)).filter("closed")
    )
    return (
        grouped.join(complete_groups, ["file", "stretch"], "left_semi")
        .groupBy("file", "stretch")
        .agg(*exprs("sort_array(collect_list(struct(number, line))) AS lines"))
        .selectExpr(
            "file", "lines.number AS numbers", r"array_join(lines.line, '\n') AS line"
        )
    )
