"""Tests that approximate results stay within their stated error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from tallyhouse.functions.times import DAY
from tallyhouse.queries import estimates
from tallyhouse.queries.definitions import with_definitions
from tallyhouse.reports.estimates import estimate_frequent_emitters
from tests.chain import HUB, Chain, address
from tests.comparing import run_sql
from tests.frames import collect_dict


def compute_exact_values(ledger, query, *definitions):
    keys, values = run_sql(ledger, with_definitions(query, *definitions)).columns
    return dict(zip(keys.to_pylist(), values.to_pylist()))


def test_contract_callers(spark, large_ledger):
    exact = compute_exact_values(
        large_ledger,
        """SELECT coalesce(to_address, 'all'), count(DISTINCT address) FROM contacts
           WHERE kind = 'call' AND block_timestamp < (SELECT cutoff FROM terms) GROUP BY ROLLUP (to_address)""",
        "contacts",
    )
    estimated = collect_dict(
        estimates.approx_contract_callers(spark, large_ledger), "contract", "callers"
    )
    assert estimated == pytest.approx(exact, rel=0.03, abs=1)


def test_rolling_senders(spark, large_ledger):
    exact = compute_exact_values(
        large_ledger,
        """, active AS (SELECT DISTINCT block_timestamp::DATE AS day, from_address FROM token_transfers
                        WHERE from_address != '0x' || repeat('0', 40))
           SELECT window_end, count(DISTINCT from_address)
           FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS window_end FROM active)
           LEFT JOIN active ON day BETWEEN window_end - 29 AND window_end GROUP BY window_end""",
    )
    estimated = collect_dict(
        estimates.approx_rolling_senders(spark, large_ledger), "window_end", "senders"
    )
    assert estimated == pytest.approx(exact, rel=0.03, abs=1)


def test_rolling_senders_are_zero_for_inactive_windows(spark, tmp_path):
    chain = (
        Chain()
        .transfer(HUB, address("a"), None, None)
        .at(40 * DAY)
        .transfer(HUB, address("a"), HUB, 1)
    )
    chain.at(50 * DAY).mint(HUB, HUB, 1).transfer(HUB, None, HUB, 1)
    windows = sorted(
        estimates.approx_rolling_senders(spark, chain.write(tmp_path)).collect()
    )
    assert [window.senders for window in windows] == [1] * 30 + [0] * 10 + [1]


def test_transfer_quantiles(spark, large_ledger):
    sorted_values_sql = "SELECT token_address, list_sort(list(value::DOUBLE)) FROM sound_transfers GROUP BY ALL"
    values_by_token = compute_exact_values(
        large_ledger, sorted_values_sql, "sound_transfers"
    )
    rows = estimates.approx_transfer_quantiles(spark, large_ledger).collect()
    assert {row.token_address: row.transfers for row in rows} == {
        token: len(values) for token, values in values_by_token.items()
    }
    for row in rows:
        values, rank_tolerance = (
            values_by_token[row.token_address],
            0.005 * row.transfers + 1,
        )
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in values
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert (
                min_rank - rank_tolerance
                <= quantile * row.transfers
                <= max_rank + rank_tolerance
            )


def test_finds_frequent_emitters_when_cardinality_exceeds_sketch_capacity(spark):
    logs_df = spark.range(500_000).selectExpr(
        """CASE WHEN id % 1000 < 300 THEN 'busy' WHEN id % 1000 < 308 THEN 'at the limit'
                WHEN id % 1000 < 311 THEN 'modest' WHEN id % 1000 < 800 THEN string(id) END AS address"""
    )
    estimated = collect_dict(
        estimate_frequent_emitters(logs_df), "address", "log_count"
    )
    assert estimated == pytest.approx({"busy": 150_000, "at the limit": 4000}, abs=400)


def test_frequent_emitter_counts_accumulate_across_sketch_merges(spark, monkeypatch):
    monkeypatch.setattr("tallyhouse.reports.estimates.SKETCHES_PER_MERGE", 2)
    logs_df = spark.range(200_000, numPartitions=20).selectExpr(
        """CASE WHEN id < 2000 THEN 'in one merge' WHEN id % 99 = 0 THEN 'thin everywhere'
                ELSE string(id) END AS address"""
    )
    estimated = collect_dict(
        estimate_frequent_emitters(logs_df), "address", "log_count"
    )
    assert estimated == pytest.approx(
        {"in one merge": 2000, "thin everywhere": 2000}, abs=200
    )
