"""Tests for streaming jobs with late data, duplicates across batches, restarts and mid-batch failures."""

from __future__ import annotations

import os
import random
import time
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse import cli
from tallyhouse.functions.amounts import UNITS_PER_COIN
from tallyhouse.functions.sql import exprs
from tallyhouse.functions.times import DAY, HOUR, utc_day
from tallyhouse.functions.words import ZERO_ADDRESS
from tallyhouse.plans.distribution import Distribution
from tallyhouse.streaming.catalog import STREAM_JOBS
from tallyhouse.streaming.job import INBOXES, JobFolder
from tallyhouse.terms import Terms
from tests.background import run_cases
from tests.chain import COLLECTIBLE, HUB, ROUTER, START, Chain, address, write_rows
from tests.frames import collect_tuples

ALICE, BOB, FARM, POOL, OLD_POOL, NEW_POOL, X = map(
    address, ["alice", "bob", "farm", "pool", "old", "new", "x"]
)


def elapsed_seconds_sql(timestamp_col: str) -> str:
    return f"unix_seconds({timestamp_col}) - {int(START.timestamp())}"


class ReplayingFeed:
    """Feeds chain data to a job incrementally, failing each batch before its checkpoint commit to force a replay.

    Each delivery's files are backdated by months relative to the last, simulating a backfill moved into the inbox.
    """

    def __init__(self, spark, base_dir: Path, job_name: str) -> None:
        self.chain = Chain().v2_pool(POOL, HUB, X).v1_pool(OLD_POOL, X)
        self._plan = Distribution.open(spark, self.chain.write(base_dir / "static"))
        self._inboxes = base_dir / "inboxes"
        self._folder = JobFolder(spark, str(base_dir / "job"), utc_day)
        self._job_type = STREAM_JOBS[job_name]
        self._deliveries = 0

    def deliver(self, *columns: str, repeat_later: bool = True) -> list[tuple]:
        """Write the chain's rows to the inboxes, run the job and return its sorted result."""
        chain = self.chain
        rows_by_table = {
            "event_logs": chain.logs,
            "token_transfers": chain.transfers,
            "call_traces": chain.traces,
        }
        self._deliveries += 1
        for inbox in self._job_type.inboxes:
            for table in INBOXES[inbox]:
                path = (
                    self._inboxes / inbox / f"{table.name}-{self._deliveries}.parquet"
                )
                write_rows(rows_by_table[table.name] * 2, table, path)
                os.utime(path, (0, time.time() - 200 * DAY * self._deliveries))
        if not repeat_later:
            for delivered_rows in rows_by_table.values():
                delivered_rows.clear()

        class InterruptedJob(self._job_type):
            def apply(self, batch_id, batch_df):
                super().apply(batch_id, batch_df)
                raise InterruptedError

        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            InterruptedJob(self._folder, self._plan).start(
                str(self._inboxes)
            ).awaitTermination()
        job = self._job_type(self._folder, self._plan)
        job.start(str(self._inboxes)).awaitTermination()
        return sorted(collect_tuples(job.result().selectExpr(*columns)))


def log_decode(feed):
    columns = ("event_name", "decoded_logs", "quarantined_logs")
    feed.chain.logs.clear()
    feed.chain.sync(POOL, 1, 2).emit(POOL, "Sync", 1).emit(POOL, "Paused").emit(
        POOL, "Paused", topics=["0xunknown"]
    )
    assert feed.deliver(*columns) == [("Paused", 1, 0), ("Sync", 1, 1)]
    feed.chain.sync(POOL, 1, 2)
    assert feed.deliver(*columns) == [("Paused", 1, 0), ("Sync", 2, 1)]


def pool_registry(feed):
    feed.chain.logs.clear()
    feed.chain.at(20).v2_pool(NEW_POOL, X, HUB)
    assert feed.deliver(
        "pool", "pool_version", "token1", elapsed_seconds_sql("created")
    ) == [(NEW_POOL, 2, HUB, 20)]
    feed.chain.at(10).v1_pool(NEW_POOL, X)
    assert feed.deliver(
        "pool", "pool_version", "token1", elapsed_seconds_sql("created")
    ) == [(NEW_POOL, 1, None, 10)]


def latest_reserves(feed):
    feed.chain.at(30).sync(NEW_POOL, 3, 4)
    assert feed.deliver("pool") == []
    feed.chain.at(10).v2_pool(NEW_POOL, X, HUB).at(20).sync(NEW_POOL, 1, 2)
    assert feed.deliver("pool", "reserve0", "hub_reserve") == [(NEW_POOL, "3", 4)]


def hourly_flows(feed):
    columns = (elapsed_seconds_sql("hour_start"), "trades", "volume", "net_flow")
    feed.chain.emit(OLD_POOL, "AddLiquidity", ALICE, 100, 1).at(90 * DAY).emit(
        OLD_POOL, "TokenPurchase", BOB, 5, 1
    )
    assert feed.deliver(*columns) == [(0, 0, 0, 100), (90 * DAY, 1, 5, 5)]
    feed.chain.at(HOUR - 1).emit(OLD_POOL, "EthPurchase", BOB, 1, 30)
    assert feed.deliver(*columns) == [(0, 1, 30, 70), (90 * DAY, 1, 5, 5)]


def liquidity_drains(feed):
    columns = (
        f"({elapsed_seconds_sql('block_timestamp')}) DIV {DAY}",
        f"previous_reserve DIV {UNITS_PER_COIN}",
        f"hub_reserve DIV {UNITS_PER_COIN}",
    )
    feed.chain.sync(POOL, 10 * UNITS_PER_COIN, 1).at(9 * DAY).sync(
        POOL, 4 * UNITS_PER_COIN, 1
    ).sync(POOL, 2 * UNITS_PER_COIN, 1).sync(POOL, UNITS_PER_COIN, 1)
    assert feed.deliver(*columns) == [(9, 10, 4)]
    feed.chain.at(3 * DAY).sync(POOL, 6 * UNITS_PER_COIN, 1)
    assert feed.deliver(*columns) == []
    feed.chain.at(5 * DAY).sync(POOL, 2 * UNITS_PER_COIN, 1).sync(
        POOL, 9 * UNITS_PER_COIN, 1
    ).sync(POOL, 10**29, 1)
    assert feed.deliver(*columns) == [(5, 6, 2), (9, 9, 4)]


def collectible_users(feed):
    feed.chain.mint(COLLECTIBLE, ALICE, UNITS_PER_COIN).mint(
        COLLECTIBLE, POOL, UNITS_PER_COIN
    )
    assert feed.deliver("*") == [(ALICE, UNITS_PER_COIN, True, False)]
    feed.chain.transfer(COLLECTIBLE, ALICE, BOB, 1).burn(COLLECTIBLE, BOB, 0)
    assert feed.deliver("*") == [(BOB, 1, False, True)]


def first_contacts(feed):
    feed.chain.at(Terms.cutoff).call(ALICE, ROUTER)
    assert feed.deliver("address", "first_kind", "eligible") == [(ALICE, "call", False)]
    feed.chain.at(5).transfer(X, ALICE, POOL, None)
    assert feed.deliver(
        elapsed_seconds_sql("first_contact"), "first_kind", "eligible"
    ) == [(5, "transfer", True)]
    feed.chain.call(ALICE, ROUTER, status=0)
    assert feed.deliver(elapsed_seconds_sql("first_contact"), "first_kind") == [
        (5, "call")
    ]


def caller_sessions(feed):
    columns = (
        elapsed_seconds_sql("session_start"),
        elapsed_seconds_sql("session_end"),
        "calls",
        "failed_calls",
    )
    early, late = DAY - HOUR, DAY + HOUR
    feed.chain.at(early).call(ALICE, ROUTER).at(late).call(ALICE, POOL, status=0).call(
        BOB, POOL, trace_address="0"
    )
    assert feed.deliver(*columns) == [(early, early, 1, 0), (late, late, 1, 1)]
    feed.chain.at(DAY).call(ALICE, ROUTER, status=None).at(late + HOUR + 1).call(
        ALICE, ROUTER
    )
    assert feed.deliver(*columns) == [
        (early, late, 3, 1),
        (late + HOUR + 1, late + HOUR + 1, 1, 0),
    ]


def stake_matches(feed):
    feed.chain.transfer(POOL, ALICE, FARM, "05")
    late_transfer = feed.chain.transfers.pop()
    feed.chain.transfer(X, ALICE, FARM, 5).emit(FARM, "Withdrawn", ALICE, 5)
    assert feed.deliver("event", "token_address", repeat_later=False) == [
        ("Withdrawn", None)
    ]
    feed.chain.emit(FARM, "Staked", ALICE, 5)
    assert feed.deliver("event", "token_address", repeat_later=False) == [
        ("Staked", X),
        ("Withdrawn", None),
    ]
    feed.chain.transfers.append(late_transfer)
    assert feed.deliver("event", "token_address") == [
        ("Staked", POOL),
        ("Withdrawn", None),
    ]


def position_rewards(feed):
    columns = ("round(reward, 9)", "final_shares", "address")
    feed.chain.mint(POOL, ALICE, 2).sync(POOL, UNITS_PER_COIN, 1)
    feed.chain.at(10).mint(OLD_POOL, BOB, 1).emit(
        OLD_POOL, "AddLiquidity", BOB, UNITS_PER_COIN, 1
    )
    zero_address_rows = [(0, -2, ZERO_ADDRESS), (0, -1, ZERO_ADDRESS)]
    assert feed.deliver(*columns, repeat_later=False) == [
        *zero_address_rows,
        (0, 1, BOB),
        (10, 2, ALICE),
    ]
    feed.chain.at(30).sync(POOL, 3 * UNITS_PER_COIN, 1).at(70).sync(
        POOL, UNITS_PER_COIN, 1
    ).at(Terms.cutoff).mint(POOL, BOB, 1)
    assert feed.deliver(*columns) == [
        *zero_address_rows,
        (10 + 10, 1, BOB),
        (10 + 10 + 30, 2, ALICE),
    ]


SCENARIOS = (
    position_rewards,
    liquidity_drains,
    stake_matches,
    log_decode,
    pool_registry,
    latest_reserves,
    hourly_flows,
    collectible_users,
    first_contacts,
    caller_sessions,
)


@pytest.fixture(scope="module")
def told_stories(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("streams")
    scenarios_by_name = {scenario.__name__: scenario for scenario in SCENARIOS}
    return run_cases(
        request,
        lambda name: scenarios_by_name[name](
            ReplayingFeed(spark, base_dir / name, name)
        ),
    )


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_job(told_stories, name):
    told_stories[name].result()


def test_liquidity_drains_handles_out_of_order_snapshots(spark, tmp_path):
    chain = Chain().v2_pool(POOL, HUB, X).v2_pool(NEW_POOL, HUB, FARM)
    rng = random.Random(0)
    plan = Distribution.open(spark, chain.write(tmp_path))
    job = STREAM_JOBS["liquidity_drains"](
        JobFolder(spark, str(tmp_path / "job"), utc_day), plan
    )
    # The snapshots span several block ranges, one of which crosses midnight.
    event_times = rng.sample(range(DAY - 4 * HOUR, DAY + 4 * HOUR), 90)
    snapshots = [
        (
            rng.choice([POOL, NEW_POOL]),
            event_time,
            rng.choice([1, 3, 9]) * UNITS_PER_COIN,
        )
        for event_time in event_times
    ]
    for start, end in pairwise([0, 76, 82, 90]):
        for pool, event_time, reserve in snapshots[start:end]:
            chain.at(event_time).sync(pool, reserve, 1)
        write_rows(
            chain.logs, *INBOXES["event_logs"], path := tmp_path / f"{end}.parquet"
        )
        job.apply(str(end), job.select(spark.read.parquet(str(path))))
        expected = [
            (pool, event_time, prev_reserve, reserve)
            for (prev_pool, _, prev_reserve), (pool, event_time, reserve) in pairwise(
                sorted(snapshots[:end])
            )
            if prev_pool == pool and prev_reserve > 2 * reserve
        ]
        alerts_df = job.result().selectExpr(
            "pool",
            elapsed_seconds_sql("block_timestamp"),
            "previous_reserve",
            "hub_reserve",
        )
        assert sorted(collect_tuples(alerts_df)) == expected


def test_position_rewards_selects_only_pool_rows_and_scans_batch_once(spark, tmp_path):
    chain = (
        Chain()
        .v2_pool(POOL, HUB, X)
        .mint(POOL, ALICE, 2)
        .sync(POOL, UNITS_PER_COIN, 1)
        .at(10)
        .sync(POOL, UNITS_PER_COIN, 2)
    )
    chain.transfer(HUB, ALICE, BOB, 5).emit(FARM, "Staked", ALICE, 1)
    plan = Distribution.open(spark, chain.write(tmp_path / "static"))
    for table, rows in zip(INBOXES["block_ranges"], (chain.logs, chain.transfers)):
        write_rows(
            rows, table, tmp_path / "inboxes" / "block_ranges" / f"{table.name}.parquet"
        )

    class RowCountingJob(STREAM_JOBS["position_rewards"]):
        def select(self, blocks_df):
            return (
                super()
                .select(blocks_df)
                .observe("selected", *exprs("count(*) AS rows"))
            )

    job = RowCountingJob(JobFolder(spark, str(tmp_path / "job")), plan)
    query = job.start(str(tmp_path / "inboxes"))
    query.awaitTermination()
    assert query.lastProgress.observedMetrics["selected"].rows == 3
    assert sorted(collect_tuples(job.result().select("reward", "final_shares"))) == [
        (0, -2),
        (pytest.approx(10), 2),
    ]


def test_position_rewards_resolves_links_without_building_pool_ledger(
    spark, awkward_ledger, tmp_path
):
    plan = Distribution.open(spark, awkward_ledger)
    STREAM_JOBS["position_rewards"](JobFolder(spark, str(tmp_path)), plan)
    assert "pool_ledger" not in vars(plan)
    assert (
        sorted(collect_tuples(plan.standalone_links))
        == sorted(collect_tuples(plan.secondary_links))
        != []
    )


def test_running_job_picks_up_new_files(spark, tmp_path):
    chain = Chain().v1_pool(OLD_POOL, X)
    plan = Distribution.open(spark, chain.write(tmp_path))
    job = STREAM_JOBS["hourly_flows"](JobFolder(spark, str(tmp_path / "job")), plan)
    inbox = tmp_path / "inboxes" / "event_logs"
    inbox.mkdir(parents=True)
    query = job.start(str(inbox.parent), every="1 second")
    try:
        for batch_number in range(1, 3):
            chain.emit(OLD_POOL, "TokenPurchase", ALICE, 5, 1)
            write_rows(chain.logs, *INBOXES["event_logs"], tmp_path / "next.parquet")
            (tmp_path / "next.parquet").rename(inbox / f"{batch_number}.parquet")
            query.processAllAvailable()
            assert collect_tuples(job.result().select("trades", "volume")) == [
                (batch_number, 5 * batch_number)
            ]
    finally:
        query.stop()


def test_cli_runs_streaming_job(spark, tmp_path):
    chain = Chain().v1_pool(OLD_POOL, X)
    ledger = chain.write(tmp_path)
    write_rows(
        chain.logs,
        *INBOXES["event_logs"],
        tmp_path / "inboxes" / "event_logs" / "first.parquet",
    )
    assert (
        cli.main(
            [
                "stream",
                "pool_registry",
                ledger,
                str(tmp_path / "inboxes"),
                str(tmp_path / "job"),
            ]
        )
        == 0
    )
    job = STREAM_JOBS["pool_registry"](
        JobFolder(spark, str(tmp_path / "job")), Distribution.open(spark, ledger)
    )
    assert collect_tuples(job.result().select("pool", "token0")) == [(OLD_POOL, X)]
