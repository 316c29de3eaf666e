"""Tests for incrementally updated tables: atomic commits, idempotent replays and minimal file rewrites."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tallyhouse.functions.amounts import UNITS_PER_COIN
from tallyhouse.functions.times import DAY
from tallyhouse.functions.words import ZERO_ADDRESS
from tallyhouse.plans.distribution import Distribution
from tallyhouse.plans.history import HistoryPlan
from tallyhouse.plans.incremental import OutOfOrderError, RewardStore
from tallyhouse.plans.merges import BalanceStore, PayoutStore
from tallyhouse.queries.upkeep import incremental_rewards
from tallyhouse.sources import versioned
from tallyhouse.sources.files import Folder
from tallyhouse.sources.raw import RawLedger
from tallyhouse.sources.scratch import (
    materialize,
    get_shared_folder,
    short_lived_tables,
)
from tallyhouse.sources.versioned import VersionedTable
from tests.chain import HUB, START, Chain, address
from tests.frames import create_df, collect_dict, collect_tuples

KEY = "block_number"
SCHEMA = "block_number BIGINT, size BIGINT"
ALICE, BOB, POOL, TOKEN = map(address, ["alice", "bob", "pool", "token"])


def create_partitioned_table(spark, table_dir, combine=None):
    return VersionedTable(spark, str(table_dir), SCHEMA, "block_number DIV 10", combine)


def add_up(rows):
    return rows.groupBy(KEY).sum("size").toDF(KEY, "size").filter("size != 0")


def stop(*_, **__):
    raise InterruptedError


def test_commit_preserves_existing_files_and_supports_time_travel(spark, tmp_path):
    table = create_partitioned_table(spark, tmp_path, add_up)
    table.commit("a/b", create_df(spark, SCHEMA, [(1, 5), (11, 5), (21, 5)]))
    original_files = set(table.read().inputFiles())
    table.commit("c", create_df(spark, SCHEMA, [(11, 1), (12, 1), (21, -5)]))
    reopened = create_partitioned_table(spark, tmp_path, add_up)
    assert collect_dict(reopened.read(), KEY, "size") == {1: 5, 11: 6, 12: 1}
    assert collect_dict(reopened.read(as_of="a/b"), KEY, "size") == {1: 5, 11: 5, 21: 5}
    assert (
        spark.read.parquet(*set(reopened.read().inputFiles()) - original_files).count()
        == 3
    )
    assert original_files < set(reopened.read().inputFiles())


def test_block_lookup_reads_only_covering_ranges(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "LOOKUP_RANGES", 2)
    table = create_partitioned_table(spark, tmp_path)
    table.commit("a", create_df(spark, SCHEMA, [(block, 1) for block in range(40)]))
    result_df = table.read_around(create_df(spark, SCHEMA, [(8, 0), (11, 0), (35, 0)]))
    assert set(collect_dict(result_df, KEY, "size")) == {8, 9, 10, 11, 35}


def test_interrupted_commit_preserves_previous_version(spark, tmp_path, monkeypatch):
    batch_df = create_df(spark, SCHEMA, [(1, 1)])
    create_partitioned_table(spark, tmp_path, add_up).commit("a", batch_df)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "rename", stop)
        create_partitioned_table(spark, tmp_path, add_up).commit("b", batch_df)
    assert collect_tuples(create_partitioned_table(spark, tmp_path).read()) == [(1, 1)]
    for batch_id in ("b", "b", "a"):
        create_partitioned_table(spark, tmp_path, add_up).commit(batch_id, batch_df)
    assert collect_tuples(create_partitioned_table(spark, tmp_path, add_up).read()) == [
        (1, 2)
    ]


def test_replayed_insert_returns_same_new_rows(spark, tmp_path):
    create_partitioned_table(spark, tmp_path).insert_new(
        "a", create_df(spark, SCHEMA, [(1, 1), (1, 1)]), [KEY]
    )
    for _ in range(2):
        inserted_df = create_partitioned_table(spark, tmp_path).insert_new(
            "b", create_df(spark, SCHEMA, [(1, 1), (2, 2), (2, 2)]), [KEY]
        )
        assert collect_tuples(inserted_df) == [(2, 2)]
    assert create_partitioned_table(spark, tmp_path).read().count() == 2


def test_small_appends_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_APPENDS", 1)
    table = create_partitioned_table(spark, tmp_path)
    for i in range(4):
        assert collect_tuples(
            table.insert_new(str(i), create_df(spark, SCHEMA, [(i, 1)]), [KEY])
        ) == [(i, 1)]
    assert len(table.read().inputFiles()) == 1
    assert collect_dict(table.read(), KEY, "size") == {0: 1, 1: 1, 2: 1, 3: 1}
    first_commit, *_, last_commit = sorted(
        (tmp_path / versioned.COMMITS_FOLDER).glob("0*.json")
    )
    assert last_commit.stat().st_size == first_commit.stat().st_size


def test_rejects_reopening_table_with_different_partitioning(spark, tmp_path):
    create_partitioned_table(spark, tmp_path).commit(
        "a", create_df(spark, SCHEMA, [(1, 1)])
    )
    with pytest.raises(ValueError, match="partitioned by block_number DIV 10"):
        VersionedTable(
            spark, str(tmp_path), SCHEMA, partition_by="block_number DIV 100"
        )


def test_rejects_concurrent_writer(spark, tmp_path):
    first_writer = create_partitioned_table(spark, tmp_path)
    second_writer = create_partitioned_table(spark, tmp_path)
    first_writer.commit("a", create_df(spark, SCHEMA, [(1, 1)]))
    with pytest.raises(FileExistsError):
        second_writer.commit("b", create_df(spark, SCHEMA, [(2, 2)]))


def test_balances_are_inserted_updated_and_deleted(spark, tmp_path):
    chain = (
        Chain().mint(TOKEN, ALICE, 5).transfer(TOKEN, ALICE, BOB, 5).mint(TOKEN, BOB, 2)
    )
    transfers_df = RawLedger(spark, chain.write(tmp_path)).transfers
    store = BalanceStore(spark, str(tmp_path / "book"))
    store.apply("first", transfers_df.filter("log_index = 0"))
    for _ in range(2):
        store.apply("second", transfers_df.filter("log_index > 0"))
    assert collect_dict(store.table.read(), "address", "balance") == {
        ZERO_ADDRESS: -7,
        BOB: 7,
    }


def test_payout_merge_reports_each_change_type(spark, tmp_path):
    schema = "address STRING, earnings DOUBLE, reasons STRING"
    old_rows = [
        ("gone", 1.0, "user"),
        ("same", 1.0, "user"),
        ("more", 1.0, "user"),
        ("why", 1.0, "user"),
    ]
    new_rows = [
        ("new", 1.0, "user"),
        ("same", 1.0000005, "user"),
        ("more", 1.1, "user"),
        ("why", 1.0, "lp,user"),
    ]
    store = PayoutStore(spark, str(tmp_path))
    store.merge("old", create_df(spark, schema, old_rows))
    for _ in range(2):
        changes = collect_dict(
            store.merge("new", create_df(spark, schema, new_rows)), "address", "change"
        )
        assert changes == {
            "gone": "delete",
            "new": "insert",
            "same": "keep",
            "more": "update",
            "why": "update",
        }
        assert sorted(collect_tuples(store.table.read())) == sorted(new_rows)


def test_reward_store_recovers_from_failure_between_commits_and_rejects_out_of_order_rows(
    spark, tmp_path, monkeypatch
):
    chain = (
        Chain()
        .v2_pool(POOL, HUB, TOKEN)
        .mint(POOL, ALICE, 1)
        .sync(POOL, UNITS_PER_COIN, UNITS_PER_COIN)
    )
    chain.at(10).mint(POOL, BOB, 1).at(30).sync(POOL, UNITS_PER_COIN, 1)
    plan = Distribution.open(spark, chain.write(tmp_path))
    is_early = f"unix_seconds(block_timestamp) <= {START.timestamp() + 10}"
    early_df = plan.pool_ledger.filter(is_early)
    late_df = plan.pool_ledger.filter(f"NOT {is_early}")

    def open_store():
        return RewardStore(spark, str(tmp_path / "book"), plan.secondary_links, HUB)

    open_store().extend("early", early_df)
    failing_store = open_store()
    monkeypatch.setattr(failing_store.pools, "commit", stop)
    with pytest.raises(InterruptedError):
        failing_store.extend("late", late_df)
    for _ in range(2):
        open_store().extend("late", late_df)
    assert collect_dict(open_store().rewards(), "address", "reward") == pytest.approx(
        {ZERO_ADDRESS: 0, ALICE: 20, BOB: 10}
    )
    with pytest.raises(OutOfOrderError):
        open_store().extend("late again", late_df)


def test_incremental_rewards_write_only_changed_positions_and_are_idempotent(
    spark, tmp_path
):
    chain = (
        Chain()
        .v2_pool(POOL, HUB, TOKEN)
        .mint(POOL, ALICE, 1)
        .sync(POOL, UNITS_PER_COIN, UNITS_PER_COIN)
        .at(10)
        .sync(POOL, UNITS_PER_COIN, 1)
    )
    ledger_dir = chain.at(100 * DAY).mint(POOL, BOB, 1).write(tmp_path)
    for _ in range(2):
        rewards_df = incremental_rewards(
            spark, ledger_dir, str(tmp_path / "book")
        ).filter(f"address = '{ALICE}'")
        assert collect_tuples(rewards_df.select("first_reward", "reward")) == [
            pytest.approx((10, 100 * DAY))
        ]
    assert (
        spark.read.parquet(f"{tmp_path}/book/positions/data/*")
        .filter(f"address = '{ALICE}'")
        .count()
        == 1
    )


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files
    assert all(get_shared_folder(spark).removeprefix("file:") in path for path in files)


def test_temporary_table_cleanup_preserves_plan_tables(spark, awkward_ledger):
    history = HistoryPlan(spark, awkward_ledger)
    with short_lived_tables(spark):
        files = [
            Path(urlparse(file).path)
            for file in materialize(history.v1_pools).inputFiles()
        ]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert history.v1_pools.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def count_scanned_rows(rows) -> int:
    """Return the total number of rows output by the Parquet scans of an executed DataFrame."""
    leaves = rows._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if "parquet" in scan.nodeName()
    )


def test_key_lookup_skips_non_matching_parquet_pages(spark, tmp_path, request):
    table = VersionedTable(
        spark, str(tmp_path), "address STRING, size BIGINT", key="address"
    )
    table.commit(
        "all",
        spark.range(0, 400_000, 1, 1).selectExpr(
            "md5(string(id)) AS address", "id AS size"
        ),
    )
    table.commit(
        "more",
        create_df(
            spark, "address string, size long", [(ALICE, -1), (BOB, -2), (None, -3)]
        ),
    )
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    request.addfinalizer(lambda: spark.conf.unset("spark.sql.adaptive.enabled"))
    matched_df = table.read(
        spark.sql(
            f"SELECT explode(array(md5('7'), '{ALICE}', 'unknown', NULL)) AS address"
        )
    )
    assert sorted(size for _, size in collect_tuples(matched_df)) == [-1, 7]
    assert 0 < count_scanned_rows(matched_df) < 400_000 / 3
    with pytest.raises(ValueError, match="has the key address"):
        VersionedTable(spark, str(tmp_path), "address STRING, size BIGINT")
