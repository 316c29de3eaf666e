"""Read and write indexed WARC archives.

An archive is a folder with WARC files in `records/` and a Parquet table in `index/` that stores each
record's file, offset, length, URL and digest. To read pages, filter the index with any Spark
expression and pass it to `read_pages`. The selected byte ranges are sorted, and nearby ranges are
coalesced into one request.

Each task attempt writes uniquely named files, and only attempts that Spark commits are indexed.
A lost executor can therefore leave orphan files, but never incorrect or duplicate pages.
Tasks access files through `pyarrow.fs`, so the folder must be on a filesystem that it supports.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from hashlib import sha1
from itertools import chain, groupby
from typing import NamedTuple
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.sql import exprs
from tallyhouse.llm.arrays import iter_block_slices, byte_lengths
from tallyhouse.llm.runtime import (
    BLOCK_BYTES,
    Columns,
    map_batches,
    get_shuffle_partitions,
    store,
)
from tallyhouse.llm.warc_records import (
    WarcRecord,
    build_warcinfo_record,
    labelled_digest,
    build_page_record,
    parse_record,
)
from tallyhouse.operators.skew import broadcast_if_small
from tallyhouse.sources.files import Folder

INDEX_SCHEMA = """page_id long, url string, record_type string, refers_to long, payload_digest string,
    payload_bytes long, file string, offset long, length long"""
PAGES_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload binary"
)

MAX_FILE_BYTES = 1 << 30
MAX_FILE_RECORDS = 100_000
# Size of the file split assigned to a single read task.
READ_SPLIT_BYTES = 4 << 20
# Reading through a gap of up to this size is cheaper than issuing another request.
MAX_GAP_BYTES = 64 << 10
REQUEST_BYTES = 16 << 20


class ByteRange(NamedTuple):
    """The location of a record in a WARC file."""

    file: str
    offset: int
    length: int

    @property
    def end(self) -> int:
        return self.offset + self.length


def write_archive(
    pages: DataFrame,
    folder: str,
    *,
    revisit_bytes: int = 1000,
    captured: datetime | None = None,
    file_bytes: int = MAX_FILE_BYTES,
) -> DataFrame:
    """Write one record per row of `pages` (`page_id`, `url`, `html`) into a new archive, and return its index.

    Identical payloads of at least `revisit_bytes` are deduplicated: the page with the largest id is
    written as a response record and the others as revisit records that refer to it. Smaller payloads
    and duplicate rows with that largest id are always responses. Null `html` becomes an empty payload.
    A page with a null id is never a revisit target. The index stores URLs unchanged; record headers
    percent-encode them and use `about:blank` for a missing URL.
    """
    spark = pages.sparkSession
    archive = Folder(pages.sparkSession, folder)
    date = (
        (captured or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "binary(ifnull(html, '')) payload",
    )
    # Deduplicate on SHA-256, since SHA-1 is open to collision attacks. Salting avoids skew from common payloads.
    keyed = payloads.selectExpr(
        "*",
        "unhex(sha2(payload, 256)) AS content",
        f"pmod(xxhash64(page_id, url), {get_shuffle_partitions(spark)}) AS salt",
    )
    canonical_pages = store(
        _select_canonical_pages(
            keyed.filter(f"octet_length(payload) >= {revisit_bytes}")
        )
    )
    records = keyed.join(
        broadcast_if_small(canonical_pages), ["content", "salt"], "left"
    ).selectExpr(
        "page_id",
        "url",
        "payload",
        """IF(original_id IS NULL OR original_id <=> page_id, NULL,
              struct(original_id AS page_id, original_url AS url)) AS original""",
    )
    archive.make_folder("records")
    uri = archive.uri("records")
    index = map_batches(
        records,
        lambda batches: _write_files(batches, uri, date, file_bytes),
        INDEX_SCHEMA,
    )
    index.write.parquet(archive.path("index"))
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive's index, one row per record. `payload_digest` is the payload's hex-encoded SHA-1."""
    return spark.read.schema(INDEX_SCHEMA).parquet(Folder(spark, folder).path("index"))


def read_pages(selection: DataFrame, folder: str) -> DataFrame:
    """Fetch the records for the selected index rows as `page_id`, `url`, `record_type`, `refers_to` and `payload`.

    A revisit record resolves to the payload of the response it refers to, even if that response was
    not selected. A payload that does not match its record's digest fails the job.
    """
    spark = selection.sparkSession
    range_expr = "struct(file, offset, length)"
    revisit_keys = (
        selection.filter("refers_to IS NOT NULL")
        .select("refers_to", "payload_digest")
        .distinct()
    )
    responses = (
        read_index(spark, folder)
        .filter("record_type = 'response'")
        .selectExpr("page_id AS refers_to", "payload_digest", f"{range_expr} AS source")
        .join(revisit_keys, ["refers_to", "payload_digest"], "semi")
        .groupBy("refers_to", "payload_digest")
        .agg(*exprs("min(source) AS source"))
        .selectExpr(
            "refers_to",
            "payload_digest",
            *(f"source.{name} AS source_{name}" for name in ByteRange._fields),
        )
    )
    source_fields = ", ".join(
        f"ifnull(source_{name}, {name}) AS {name}" for name in ByteRange._fields
    )
    requests = (
        selection.select(
            "url", "refers_to", "payload_digest", "payload_bytes", *ByteRange._fields
        )
        .join(
            broadcast_if_small(store(responses)),
            ["refers_to", "payload_digest"],
            "left",
        )
        .repartition(
            get_shuffle_partitions(spark),
            *exprs("file", f"offset div {READ_SPLIT_BYTES}"),
        )
        .sortWithinPartitions("file", "offset")
        .selectExpr(
            "url",
            "payload_bytes",
            f"{range_expr} AS own",
            f"struct({source_fields}) AS source",
        )
    )
    uri = Folder(spark, folder).uri("records")
    return map_batches(
        requests, lambda batches: _read_page_batches(batches, uri), PAGES_SCHEMA
    )


def coalesce_ranges(ranges: Iterable[ByteRange]) -> list[list[ByteRange]]:
    """Deduplicate and sort byte ranges, then group nearby ranges into single read requests."""
    requests: list[list[ByteRange]] = []
    for byte_range in sorted(set(ranges)):
        last = (
            requests[-1]
            if requests and requests[-1][0].file == byte_range.file
            else None
        )
        if (
            last
            and byte_range.offset - last[-1].end <= MAX_GAP_BYTES
            and byte_range.end - last[0].offset <= REQUEST_BYTES
        ):
            last.append(byte_range)
        else:
            requests.append([byte_range])
    return requests


def _select_canonical_pages(keyed: DataFrame) -> DataFrame:
    """Select the canonical page for each duplicated payload, returning one row per payload and salt."""
    return (
        keyed.selectExpr("content", "salt", "struct(page_id, url) AS page")
        .groupBy("content", "salt")
        .agg(*exprs("max(page) AS page", "count(*) AS pages"))
        .selectExpr(
            "content",
            "salt",
            "max(page) OVER (PARTITION BY content) AS original",
            "sum(pages) OVER (PARTITION BY content) AS copies",
        )
        .filter("copies > 1")
        .selectExpr(
            "content",
            "salt",
            "original.page_id AS original_id",
            "original.url AS original_url",
        )
    )


def _write_files(
    batches: Iterator[pa.RecordBatch], uri: str, date: str, file_bytes: int
) -> Iterator[Columns]:
    """Write a partition's pages to WARC files, yielding each file's index entries after it is closed."""
    fs, root = _file_system(uri)
    pages = (
        page
        for batch in batches
        for block in iter_block_slices(byte_lengths(batch["payload"]), BLOCK_BYTES)
        for page in batch[block].to_pylist()
    )
    for first_page in pages:
        name, entries = f"{uuid4().hex}.warc.gz", []
        with fs.open_output_stream(
            f"{root}/{name}", compression=None, buffer_size=BLOCK_BYTES
        ) as output:
            offset = output.write(build_warcinfo_record(name, date))
            for page_id, url, payload, original in map(
                dict.values, chain([first_page], pages)
            ):
                length = output.write(
                    build_page_record(page_id, url, payload, original, date)
                )
                type_fields = (
                    ("revisit", original["page_id"]) if original else ("response", None)
                )
                entries.append(
                    (
                        page_id,
                        url,
                        *type_fields,
                        sha1(payload).hexdigest(),
                        len(payload),
                        name,
                        offset,
                        length,
                    )
                )
                offset += length
                if offset >= file_bytes or len(entries) >= MAX_FILE_RECORDS:
                    break
        yield list(zip(*entries))


def _read_page_batches(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[Columns]:
    fs, root = _file_system(uri)
    for batch in batches:
        for block in iter_block_slices(
            batch["payload_bytes"].to_numpy(), REQUEST_BYTES
        ):
            rows = batch[block].to_pylist()
            ranges = [
                (ByteRange(**row["own"]), ByteRange(**row["source"])) for row in rows
            ]
            records = dict(_fetch_records(fs, root, chain.from_iterable(ranges)))
            pages = (
                _build_page_row(row["url"], records[own], records[source])
                for row, (own, source) in zip(rows, ranges)
            )
            yield list(zip(*pages))


def _fetch_records(
    fs: FileSystem, root: str, ranges: Iterable[ByteRange]
) -> Iterator[tuple[ByteRange, WarcRecord]]:
    for name, requests in groupby(
        coalesce_ranges(ranges), lambda request: request[0].file
    ):
        with fs.open_input_file(f"{root}/{name}") as warc_file:
            for request in requests:
                start = request[0].offset
                data = warc_file.read_at(request[-1].end - start, start)
                for byte_range in request:
                    yield byte_range, parse_record(
                        data[byte_range.offset - start : byte_range.end - start]
                    )


def _build_page_row(url: str | None, record: WarcRecord, source: WarcRecord) -> tuple:
    if labelled_digest(source.payload) != record.fields["WARC-Payload-Digest"]:
        raise ValueError(
            f"the payload of record {record.fields['WARC-Record-ID']} does not match its digest"
        )
    return (
        record.number("Page-ID"),
        url,
        record.fields["WARC-Type"],
        record.number("Refers-To-Page-ID"),
        source.payload,
    )


def _file_system(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
