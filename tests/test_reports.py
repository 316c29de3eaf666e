"""Tests for reports at day, month and window boundaries, using hand-computed expected results."""

from __future__ import annotations

from datetime import date

import pytest

from tallyhouse.functions.amounts import UNITS_PER_COIN
from tallyhouse.functions.times import DAY, HOUR
from tallyhouse.queries import reports
from tallyhouse.reports import rankings
from tests.chain import HUB, Chain, address
from tests.frames import create_df, collect_dict, collect_tuples

ALICE, BOB, X, Y, HUB_POOL, SIDE_POOL, OLD_POOL = map(
    address, ["alice", "bob", "x", "y", "hub pool", "side", "old"]
)


@pytest.fixture
def chain():
    return (
        Chain().v2_pool(HUB_POOL, HUB, X).v2_pool(SIDE_POOL, X, Y).v1_pool(OLD_POOL, X)
    )


def test_last_price_is_forward_filled_after_hub_pool_activity_ends(
    spark, chain, tmp_path
):
    chain.sync(HUB_POOL, 2 * UNITS_PER_COIN, UNITS_PER_COIN).mint(
        SIDE_POOL, ALICE, 1
    ).sync(SIDE_POOL, 5, 1)
    chain.at(2 * DAY).sync(SIDE_POOL, 7, 1)
    liquidity_df = reports.daily_liquidity(spark, chain.write(tmp_path)).filter(
        f"pool = '{SIDE_POOL}'"
    )
    assert collect_dict(liquidity_df, "day(ledger_day)", "pool_value") == {
        1: 10,
        2: 10,
        3: 14,
    }


def test_monthly_rewards_include_inactive_months_but_not_month_starting_at_horizon(
    spark, chain, tmp_path
):
    chain.at(30 * DAY).mint(HUB_POOL, ALICE, 1).sync(HUB_POOL, UNITS_PER_COIN, 1).at(
        92 * DAY
    ).mint(HUB_POOL, BOB, 1)
    rewards = collect_dict(
        reports.monthly_rewards(spark, chain.write(tmp_path)),
        "(month(reward_month), address)",
        "reward",
    )
    assert rewards == pytest.approx(
        {(5, ALICE): DAY, (6, ALICE): 30 * DAY, (7, ALICE): 31 * DAY}
    )


def test_time_weighted_price_starts_at_first_quote_and_forward_fills_across_gaps(
    spark, chain, tmp_path
):
    chain.at(12 * HOUR).sync(HUB_POOL, 9 * UNITS_PER_COIN, UNITS_PER_COIN).sync(
        HUB_POOL, 2 * UNITS_PER_COIN, UNITS_PER_COIN
    )
    chain.at(18 * HOUR).sync(HUB_POOL, 4 * UNITS_PER_COIN, UNITS_PER_COIN).at(
        3 * DAY + 6 * HOUR
    ).sync(HUB_POOL, UNITS_PER_COIN - 1, UNITS_PER_COIN)
    bars_df = reports.daily_price_bars(spark, chain.write(tmp_path)).drop("token")
    assert sorted(collect_tuples(bars_df)) == [
        (date(2020, 5, 1), 2, 2, 4, 2, 4, 3),
        (date(2020, 5, 4), 1, 0, 0, 0, 0, 1),
    ]


def test_migration_window_includes_one_week_boundary(spark, chain, tmp_path):
    chain.mint(HUB_POOL, BOB, 1)
    chain.emit(OLD_POOL, "RemoveLiquidity", ALICE, 1, 1).emit(
        OLD_POOL, "RemoveLiquidity", BOB, 1, 1
    )
    chain.at(7 * DAY).mint(HUB_POOL, ALICE, 0).mint(SIDE_POOL, ALICE, 1).at(
        7 * DAY + 1
    ).mint(HUB_POOL, BOB, 1)
    migrations_df = reports.liquidity_migrations(spark, chain.write(tmp_path))
    assert collect_tuples(
        migrations_df.select("provider", "v2_pool", "delay_seconds")
    ) == [(ALICE, SIDE_POOL, 7 * DAY)]


def test_large_balances_carry_and_cancel_across_limbs(spark, chain, tmp_path):
    chain.transfer(X, ALICE, BOB, 10**78 - 1).transfer(
        X, ALICE, BOB, 10**78 - 1
    ).transfer(X, BOB, ALICE, 10**26)
    chain.transfer(Y, ALICE, BOB, 10**52).transfer(
        Y, BOB, ALICE, 10**52 - 1
    ).transfer(Y, BOB, ALICE, 1)
    balances = collect_dict(
        reports.token_balances(spark, chain.write(tmp_path)),
        "(token_address, address)",
        "balance",
    )
    net_amount = 2 * (10**78 - 1) - 10**26
    assert balances == {(X, BOB): str(net_amount), (X, ALICE): str(-net_amount)}


def test_ranking_breaks_many_ties_by_address(spark, hot_groups):
    earnings = {f"{i:03}": float(max(i - 150, 0)) for i in range(200)}
    ranking_df = rankings.rank_providers(
        create_df(spark, "address STRING, earnings DOUBLE", earnings.items())
    )
    expected = sorted(earnings, key=lambda provider: (-earnings[provider], provider))
    assert collect_dict(ranking_df, "place", "address") == dict(
        enumerate(expected, start=1)
    )


def test_concentration_metrics_for_equal_and_skewed_payouts(spark, hot_groups):
    rows = (
        [("equal", 0.1)] * 101
        + [("lopsided", 0.0)] * 3
        + [("lopsided", 8.0), ("nothing", 0.0)]
    )
    cohorts_df = rankings.compute_payout_concentration(
        create_df(spark, "reasons STRING, earnings DOUBLE", rows)
    )
    metrics = collect_dict(cohorts_df, "cohort", "(median_earnings, top_share, gini)")
    assert metrics["equal"] == (0.1, pytest.approx(2 / 101), 0)
    assert metrics["lopsided"] == (0, 1, 0.75)
    assert metrics["nothing"] == (0, None, None)
