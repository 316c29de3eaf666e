"""Tests for writing and reading WARC archives. All inline pages are synthetic."""

from __future__ import annotations

import gzip
from collections import Counter

from tallyhouse.llm import definitions, queries
from tallyhouse.llm.warc import (
    MAX_GAP_BYTES,
    REQUEST_BYTES,
    ByteRange,
    coalesce_ranges,
    read_pages,
    write_archive,
)
from tallyhouse.llm.warc_records import build_page_record, parse_record
from tests.comparing import assert_same_table
from tests.frames import create_df, collect_tuples
from tests.llm.samples import EDGE_CASE_TEXTS, run_sql, with_conflicting_columns

LARGE, SMALL = "é" * 500, "é" * 499 + "e"


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "page_id long, url string, html string", rows).repartition(3)
    )


def test_edge_case_pages_round_trip_with_revisits_resolved(
    spark, tmp_path, no_broadcasts
):
    rows = [
        (i, f"http://a.example/{i}", html) for i, html in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (20, None, LARGE),
        (21, "http://b.example/\r\nWARC-Type: x é", LARGE),
        (None, "", LARGE),
    ]
    rows += [
        (22, "c", LARGE),
        (22, "c", LARGE),
        (30, "d", SMALL),
        (31, "d", SMALL),
        (40, "e", "\r\n\r\nWARC/1.1\r\n"),
    ]
    archive_dir = str(tmp_path / "an archive")
    result_df = read_pages(
        write_archive(create_pages_df(spark, rows), archive_dir), archive_dir
    )
    expected = Counter(
        (
            page_id,
            url,
            *(("revisit", 22) if page_id in (20, 21, None) else ("response", None)),
            (html or "").encode(),
        )
        for page_id, url, html in rows
    )
    assert Counter(collect_tuples(result_df)) == expected


def test_writes_standard_warc_and_reads_subset_by_byte_range(spark, tmp_path):
    rows = [
        (i, f"http://a.example/{i}", LARGE if i % 3 else f"<p>{i}</p>")
        for i in range(300)
    ]
    index_df = write_archive(
        create_pages_df(spark, rows), str(tmp_path), file_bytes=20_000
    )
    entries = index_df.collect()
    assert len({entry.file for entry in entries}) > 3
    for entry in entries:
        content = (tmp_path / "records" / entry.file).read_bytes()
        assert gzip.decompress(content).startswith(
            b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
        )
        record = gzip.decompress(content[entry.offset : entry.offset + entry.length])
        assert f"WARC-Target-URI: {entry.url}\r\n".encode() in record
        assert (LARGE.encode() in record) == (entry.page_id == 299)
    subset_df = read_pages(index_df.filter("page_id IN (3, 4)"), str(tmp_path)).select(
        "page_id", "refers_to", "payload"
    )
    assert set(collect_tuples(subset_df)) == {
        (3, None, b"<p>3</p>"),
        (4, 299, LARGE.encode()),
    }


def test_coalesces_nearby_ranges_in_same_file():
    nearby = [
        ByteRange("a", 0, 10),
        ByteRange("a", 10, 5),
        ByteRange("a", 15 + MAX_GAP_BYTES, 5),
    ]
    separate = [
        ByteRange("a", 21 + 2 * MAX_GAP_BYTES, 5),
        ByteRange("b", 0, REQUEST_BYTES),
        ByteRange("b", REQUEST_BYTES, 1),
    ]
    assert coalesce_ranges([*reversed(separate), *nearby, nearby[1]]) == [
        nearby,
        *([byte_range] for byte_range in separate),
    ]


def test_revisit_references_response_record_id():
    response = parse_record(
        build_page_record(2, "u", b"body", None, "2020-01-01T00:00:00Z")
    )
    revisit = parse_record(
        build_page_record(
            1, "v", b"body", {"page_id": 2, "url": "u"}, "2020-01-01T00:00:00Z"
        )
    )
    assert revisit.fields["WARC-Refers-To"] == response.fields["WARC-Record-ID"]
    assert (response.payload, revisit.payload) == (b"body", b"")


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert read_pages(
        write_archive(create_pages_df(spark, []), str(tmp_path)), str(tmp_path)
    ).isEmpty()


def test_archived_pages_match_sql_definition(spark, corpus):
    assert_same_table(
        queries.archived_pages(spark, corpus),
        run_sql(corpus, "pages", definitions.ARCHIVED_PAGES_SQL),
    )
