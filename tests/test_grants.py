"""Tests for the user grant quality checks, using hand-computed expected results."""

from __future__ import annotations

from tallyhouse.functions.amounts import UNITS_PER_COIN
from tallyhouse.functions.times import DAY, HOUR
from tallyhouse.queries import quality
from tallyhouse.terms import Terms
from tests.chain import HUB, ROUTER, Chain, address
from tests.frames import collect_tuples

ALICE, BOB, CAROL, X, Y, POOL, OTHER_POOL = map(
    address, ["alice", "bob", "carol", "x", "y", "pool", "other pool"]
)


def test_activity_threshold_frees_only_non_provider_grants(spark, tmp_path):
    chain = (
        Chain().v2_pool(POOL, HUB, X).mint(POOL, CAROL, 1).sync(POOL, UNITS_PER_COIN, 1)
    )
    chain.call(ALICE, ROUTER).call(BOB, ROUTER).call(CAROL, POOL).call(ROUTER, POOL).at(
        DAY - 1
    ).call(BOB, POOL)
    chain.at(DAY).transfer(X, ALICE, POOL, 1).at(5 * DAY).call(ALICE, ROUTER).sync(
        POOL, UNITS_PER_COIN, 1
    )
    chain.at(Terms.cutoff).call(BOB, ROUTER)
    thresholds_df = quality.activity_thresholds(
        spark, chain.write(tmp_path), Terms(user_reward=500)
    )
    assert sorted(collect_tuples(thresholds_df)) == [(1, 3, 0, 0, 0), (3, 1, 2, 1, 500)]


def test_round_trip_requires_opposite_trade_in_same_pool_within_one_hour(
    spark, tmp_path, hot_groups
):
    chain = (
        Chain()
        .v1_pool(POOL, X)
        .v1_pool(OTHER_POOL, Y)
        .emit(POOL, "TokenPurchase", ALICE, 5, 1)
    )
    chain.at(10).emit(OTHER_POOL, "EthPurchase", ALICE, 1, 5).emit(
        POOL, "EthPurchase", BOB, 1, 5
    )
    chain.at(20).emit(POOL, "AddLiquidity", ALICE, 5, 1).at(HOUR).emit(
        POOL, "EthPurchase", ALICE, 1, 5
    )
    for second in range(1, 5):
        chain.at(2 * HOUR + second).emit(POOL, "TokenPurchase", ALICE, 5, 1)
    chain.logs.append(chain.logs[-1])
    chain.at(Terms.cutoff).emit(POOL, "TokenPurchase", BOB, 5, 1)
    traders_df = quality.round_trip_traders(spark, chain.write(tmp_path))
    assert set(collect_tuples(traders_df)) == {
        (ALICE, 7, 2, 2, 1, HOUR),
        (BOB, 1, 1, 0, 0, None),
    }
