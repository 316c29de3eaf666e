"""Tests that tables requested by multiple threads are built only once."""

from __future__ import annotations

import time

import pytest

from tallyhouse.concurrency import Lazy, get_concurrently, map_concurrently, once


class FlakyTableSource(Lazy):
    attempts = 0

    @once
    def table(self):
        self.attempts += 1
        time.sleep(1)
        if self.attempts == 1:
            raise OSError("storage is down")
        return object()


def test_failure_propagates_to_waiting_threads_and_next_call_retries(spark):
    source = FlakyTableSource()
    with pytest.raises(OSError, match="storage is down"):
        get_concurrently(spark, source, "table", "table", "table")
    assert source.attempts == 1
    assert get_concurrently(spark, source, "table", "table") == [source.table] * 2
    assert source.attempts == 2


def test_threads_inherit_scheduler_pool(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.scheduler.pool", "nightly")
    try:
        assert map_concurrently(
            spark, sc.getLocalProperty, ["spark.scheduler.pool"]
        ) == ["nightly"]
    finally:
        sc.setLocalProperty("spark.scheduler.pool", None)
