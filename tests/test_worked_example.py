"""Query tests against a small example ledger, with all expected values calculated by hand.

V is a v1 pool whose shares are traded in the hub pool H, at a price of 2, and in the secondary pool S.
Until second 10, H and S are worth 2 coins each and earn 5 units each. From then until accrual ends at
second 100, V is worth 4 coins, so it earns 45 and the other two 22.5 more each. Alice holds H, Carol
holds V, and a farm holds S for Bob and Carol, who stake 1 and 3. At second 55 Alice transfers half of
her H shares to the SAFE contract, which then earns 45 / 8.
"""

from __future__ import annotations

from datetime import timedelta

import pytest

from tallyhouse import cli
from tallyhouse.functions.amounts import UNITS_PER_COIN
from tallyhouse.functions.times import DAY
from tallyhouse.functions.words import ZERO_ADDRESS
from tallyhouse.queries.catalog import QUERIES
from tallyhouse.terms import Terms
from tests.background import run_cases
from tests.chain import COLLECTIBLE, HUB, ROUTER, START, Chain, address
from tests.frames import collect_tuples

ALICE, BOB, CAROL, DAVE, FARM, SAFE = map(
    address, ["alice", "bob", "carol", "dave", "farm", "safe"]
)
V, H, S, X, Y = map(address, ["v", "h", "s", "x", "y"])
# Grants to five users and one collectible holder leave 1000 for liquidity rewards, or 10 per reward unit.
TERMS = Terms(
    cutoff=START + timedelta(days=1),
    total_reward=1120,
    user_reward=4,
    collectible_reward=100,
)
ELAPSED_SECONDS_SQL = f"unix_seconds(block_timestamp) - {int(START.timestamp())}"


def build_example_chain() -> Chain:
    chain = (
        Chain()
        .v1_pool(V, X)
        .v2_pool(H, HUB, V)
        .v2_pool(S, V, Y)
        .call(BOB, SAFE, trace_type="create")
    )
    chain.transfer(HUB, ALICE, H, 2 * UNITS_PER_COIN).mint(H, ALICE, 2).sync(
        H, 2 * UNITS_PER_COIN, UNITS_PER_COIN
    )
    chain.transfer(Y, BOB, S, 8).mint(S, FARM, 1).sync(S, UNITS_PER_COIN, 8)
    chain.emit(FARM, "Staked", BOB, 1).emit(FARM, "Staked", CAROL, 3).mint(
        COLLECTIBLE, BOB, UNITS_PER_COIN
    )
    chain.at(10).emit(V, "AddLiquidity", CAROL, 4 * UNITS_PER_COIN, 1).mint(
        V, CAROL, 1
    ).call(ALICE, ROUTER, status=0)
    chain.at(55).transfer(H, ALICE, SAFE, 1).at(100).sync(S, UNITS_PER_COIN, 5)
    return (
        chain.at(2 * DAY)
        .call(DAVE, ROUTER)
        .transfer(COLLECTIBLE, BOB, DAVE, 1)
        .emit(SAFE, "Staked", BOB, 1)
    )


# Query name -> (filter condition, select expressions, expected rows).
EXPECTED = {
    "linking_tokens": (
        "kind != 'v1'",
        "pool, kind, linking_token",
        [(H, "hub", V), (S, "secondary", V)],
    ),
    "valued_ledger": (
        "event IN ('AddLiquidity', 'Sync')",
        "pool, hub_balance, secondary_tokens, price, secondary_value",
        [
            (V, 0, 0, 0, 0),
            (H, 2 * UNITS_PER_COIN, 0, 2, 0),
            (S, 0, UNITS_PER_COIN, 2, 2e18),
            (S, 0, UNITS_PER_COIN, 2, 2e18),
        ],
    ),
    "reward_rate": (
        "true",
        f"{ELAPSED_SECONDS_SQL}, total_value, granted, reward_per_coin",
        [
            (0, 4e18, 0, 0),
            (10, 8e18, 10, 2.5),
            (55, 8e18, 45, 8.125),
            (100, 8e18, 45, 13.75),
        ],
    ),
    "linking_token_rewards": ("true", "*", [(V, 1, 27.5, 27.5)]),
    "pool_rewards": ("true", "pool, reward", [(V, 45), (H, 27.5), (S, 27.5)]),
    "share_reward_index": (
        "pool_earned != 0",
        f"pool, {ELAPSED_SECONDS_SQL}, pool_earned, reward_per_share / 1e18",
        [
            (H, 55, 16.25, 8.125),
            (H, 100, 11.25, 13.75),
            (S, 100, 27.5, 27.5),
            (V, 100, 45, 45),
        ],
    ),
    "timed_staker_rewards": (
        "true",
        "staker, reward, timed_reward",
        [(BOB, 6.875, 6.875), (CAROL, 20.625, 20.625)],
    ),
    "holding_spells": (
        "true",
        "address, held_seconds, peak_shares, mean_shares",
        [(ALICE, 100, 2, 1.55), (SAFE, 45, 1, 1), (FARM, 100, 1, 1), (CAROL, 90, 1, 1)],
    ),
    "protocol_users": ("true", "address", [(ALICE,), (BOB,)]),
    "collectible_holders": ("true", "*", [(BOB, 1)]),
    "idle_grantees": ("true", "*", [(ZERO_ADDRESS, "transfer")]),
    "depositor_rewards": (
        "true",
        "*",
        [(SAFE, H, ALICE, 5.625, 1), (SAFE, H, SAFE, 0, 0)],
    ),
    "underlying_holdings": (
        f"token_address IN ('{HUB}', '{Y}')",
        "*",
        [
            (HUB, ALICE, -2e18, 1e18, 0),
            (HUB, SAFE, 0, 1e18, 0),
            (Y, BOB, -8, 0, 2),
            (Y, CAROL, 0, 0, 6),
        ],
    ),
    "payee_statements": (
        "true",
        "address, earnings, user_grant, collectible_grant, pool_reward, staking_reward, contacts",
        [
            (ALICE, 222.75, 4, 0, 218.75, 0, 2),
            (BOB, 172.75, 4, 100, 0, 68.75, 1),
            (CAROL, 660.25, 4, 0, 450, 206.25, 0),
            (SAFE, 60.25, 4, 0, 56.25, 0, 0),
            (ZERO_ADDRESS, 4, 4, 0, 0, 0, 0),
        ],
    ),
    # On the third day Dave becomes a user, SAFE becomes a staking contract, and Bob's collectible balance drops below one token.
    "cutoff_costs": (
        "true",
        "day(cutoff_day), contact_users, providers, users, collectors, grants, pot",
        [
            (2, 2, 5, 5, 1, 120, 1000),
            (3, 2, 5, 5, 1, 120, 1000),
            (4, 3, 4, 5, 0, 20, 1100),
        ],
    ),
}


def assert_rows_equal(df, expected):
    def approx_if_float(value):
        return pytest.approx(value, rel=1e-12) if isinstance(value, float) else value

    assert [
        tuple(map(approx_if_float, row)) for row in sorted(collect_tuples(df))
    ] == sorted(expected)


@pytest.fixture(scope="module")
def ledger(tmp_path_factory):
    return build_example_chain().write(tmp_path_factory.mktemp("story"))


@pytest.fixture(scope="module")
def story_cases(request, spark, ledger):
    def check_query(name):
        condition, columns, expected = EXPECTED[name]
        result_df = QUERIES[name](spark, ledger, terms=TERMS)
        assert_rows_equal(
            result_df.filter(condition).selectExpr(*columns.split(", ")), expected
        )

    return run_cases(request, check_query)


@pytest.mark.parametrize("name", EXPECTED)
def test_query(story_cases, name):
    story_cases[name].result()


def test_reserves_are_reconciled_with_transfers_per_token(spark, ledger):
    one_coin = str(UNITS_PER_COIN)
    two_coins = str(2 * UNITS_PER_COIN)
    expected = [
        (H, 0, HUB, 1, 0, 0, "0", two_coins, two_coins, False),
        (H, 1, V, 1, 1, 1, one_coin, one_coin, "0", False),
        (S, 0, V, 2, 2, 2, one_coin, one_coin, "0", False),
        (S, 1, Y, 2, 1, 0, "3", "5", "8", False),
    ]
    assert_rows_equal(
        QUERIES["reserve_mismatches"](spark, ledger).drop("first_mismatch"), expected
    )


def test_cli_passes_terms_to_query(spark, ledger, tmp_path):
    options = "--cutoff 2020-05-02 --total-reward 1120 --user-reward 4 --collectible-reward 100".split()
    assert (
        cli.main(["query", "payout_breakdown", ledger, str(tmp_path / "why"), *options])
        == 0
    )
    totals_df = (
        spark.read.parquet(str(tmp_path / "why")).groupBy("address").sum("amount")
    )
    assert_rows_equal(totals_df, [row[:2] for row in EXPECTED["payee_statements"][2]])
    with pytest.raises(SystemExit, match="takes no cutoff"):
        cli.main(["query", "v1_pools", ledger, *options])


def test_overflowing_price_is_null_in_output_but_included_in_aggregates(
    spark, tmp_path
):
    chain = Chain().v2_pool(H, HUB, X).v2_pool(S, HUB, X).sync(H, 9 * 10**28, 1)
    ledger_dir = (
        chain.at(DAY // 2)
        .sync(S, 9 * 10**28, 0)
        .transfer(X, ALICE, BOB, 1)
        .write(tmp_path)
    )
    assert_rows_equal(
        QUERIES["token_prices"](spark, ledger_dir).selectExpr(
            ELAPSED_SECONDS_SQL, "price"
        ),
        [(0, 9 * 10**28), (DAY // 2, None)],
    )
    bars_df = QUERIES["daily_price_bars"](spark, ledger_dir).drop("token", "price_day")
    assert_rows_equal(bars_df, [(2, 9 * 10**28, None, 9 * 10**28, None, 1.35e29)])
    assert_rows_equal(
        QUERIES["daily_transfer_value"](spark, ledger_dir).select("coins"), [(1.8e11,)]
    )


def test_unrewarded_pools_reports_cause_per_pool(spark, tmp_path):
    empty_pool = address("empty")
    overflow_pool = address("overflowing")
    chain = (
        Chain()
        .v2_pool(H, HUB, V)
        .v2_pool(S, X, Y)
        .v2_pool(empty_pool, HUB, FARM)
        .v2_pool(overflow_pool, HUB, SAFE)
    )
    chain.mint(H, ALICE, 1).sync(H, UNITS_PER_COIN, 1).mint(S, ALICE, 1).sync(
        S, 5, 5
    ).mint(empty_pool, BOB, 1).sync(empty_pool, 0, 7)
    chain.at(40).mint(S, BOB, 1).mint(overflow_pool, CAROL, 1).sync(
        overflow_pool, UNITS_PER_COIN, 10**30
    ).at(100).sync(H, UNITS_PER_COIN, 2)
    expected = [
        (S, "secondary", "no_price", 2, 100 + 60),
        (empty_pool, "hub", "no_reserve", 1, 100),
        (overflow_pool, "hub", "overflow", 1, 60),
    ]
    assert_rows_equal(
        QUERIES["unrewarded_pools"](spark, chain.write(tmp_path)), expected
    )


def test_address_rank_matches_closed_form_for_two_addresses(spark, tmp_path):
    """Only the Alice-to-Bob edge counts, so her score a starts at 1/2 and becomes (1 - 0.85 a) / 2 in each of ten iterations."""
    chain = (
        Chain()
        .mint(X, ALICE, 9)
        .transfer(X, ALICE, BOB, 1)
        .transfer(Y, ALICE, BOB, 2)
        .burn(X, BOB, 1)
    )
    chain.transfer(X, BOB, BOB, 1).transfer(X, BOB, CAROL, "1.5e+21").at(
        2 * DAY
    ).transfer(X, BOB, ALICE, 1)
    fixed_point = 0.5 / 1.425
    alice_score = fixed_point + (0.5 - fixed_point) * 0.425**10
    assert_rows_equal(
        QUERIES["address_rank"](spark, chain.write(tmp_path), TERMS),
        [(ALICE, alice_score), (BOB, 1 - alice_score)],
    )


def test_every_raw_row_is_accepted_once_or_quarantined(spark, tmp_path):
    # The malformed logs and transfers are synthetic. log_index starts at 0 and follows insertion order.
    chain = (
        Chain()
        .v2_pool(H, HUB, X)
        .sync(H, 1, 1)
        .emit(None, "Sync", 1, 1)
        .emit(H, "Sync", 1)
    )
    chain.emit(H, "Sync", 1, 1, topics=[]).mint(H, ALICE, 1).mint(
        X, ALICE, 10**40
    ).mint(H, ALICE, 10**40)
    chain.transfer(X, None, BOB, 1).transfer(X, ALICE, BOB, "")
    chain.logs += chain.logs[1:3]
    chain.transfers += chain.transfers[:1]
    ledger = chain.write(tmp_path / "ledger")
    output_dir = str(tmp_path / "checked")
    expected_rejected = [
        ("event_logs", 2, "no_address", 2),
        ("event_logs", 3, "bad_data", 1),
        ("token_transfers", 7, "oversized_shares", 1),
        ("token_transfers", 8, "no_address", 1),
        ("token_transfers", 9, "bad_value", 1),
    ]
    assert_rows_equal(
        QUERIES["rejected_rows"](spark, ledger, output_dir).drop("block_number"),
        expected_rejected,
    )
    for table, log_indexes in (("event_logs", (0, 1, 4)), ("token_transfers", (5, 6))):
        expected_df = (
            spark.read.parquet(f"{ledger}/{table}.parquet")
            .filter(f"log_index IN {log_indexes}")
            .distinct()
        )
        accepted_df = spark.read.parquet(f"{output_dir}/accepted_{table}")
        assert accepted_df.count() == len(log_indexes)
        assert collect_tuples(accepted_df.sort("log_index")) == collect_tuples(
            expected_df.sort("log_index")
        )
