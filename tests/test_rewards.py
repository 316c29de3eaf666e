"""Tests for liquidity rewards, using hand-computed expected results. Rewards accrue at one unit per second."""

from __future__ import annotations

import pytest

from tallyhouse.functions.amounts import UNITS_PER_COIN
from tallyhouse.functions.words import ZERO_ADDRESS
from tallyhouse.plans.distribution import Distribution
from tallyhouse.terms import Terms
from tests.background import run_cases
from tests.chain import EXCLUDED_STAKING, FRONT, HUB, ROUTER, VAULT, Chain, address
from tests.frames import collect_dict

ALICE, BOB, FARM, X, Y = map(address, ["alice", "bob", "farm", "x", "y"])
HUB_POOL, SIDE_POOL, OLD_POOL, CLOCK = map(
    address, ["hub pool", "side pool", "old pool", "clock"]
)
HORIZON = 100


def build_exchange_chain() -> Chain:
    """Build a chain with empty pools, plus one pool used only to set the accrual horizon."""
    chain = (
        Chain()
        .v2_pool(HUB_POOL, HUB, X)
        .v2_pool(SIDE_POOL, Y, X)
        .v1_pool(OLD_POOL, X)
        .v2_pool(CLOCK, HUB, CLOCK)
    )
    return chain.at(HORIZON).sync(CLOCK, 0, 0).at(0)


def holders_share_a_pool_by_their_shares(chain):
    chain.emit(OLD_POOL, "AddLiquidity", ALICE, 10 * UNITS_PER_COIN, 1).mint(
        OLD_POOL, ALICE, 10
    )
    chain.at(50).mint(OLD_POOL, BOB, 10).emit(
        OLD_POOL, "AddLiquidity", BOB, 10 * UNITS_PER_COIN, 1
    )
    return {ALICE: 75, BOB: 25}


def a_secondary_pool_is_valued_through_its_linking_token(chain):
    chain.mint(HUB_POOL, ALICE, 1).sync(
        HUB_POOL, 100 * UNITS_PER_COIN, 100 * UNITS_PER_COIN
    )
    chain.at(10).mint(SIDE_POOL, BOB, 1).sync(SIDE_POOL, 7, 50 * UNITS_PER_COIN)
    return {ALICE: 70, BOB: 30}


def an_idle_secondary_pool_follows_the_price(chain):
    a_secondary_pool_is_valued_through_its_linking_token(chain)
    chain.at(40).sync(HUB_POOL, 200 * UNITS_PER_COIN, 50 * UNITS_PER_COIN)
    return {ALICE: 10 + 20 + 30, BOB: 10 + 30}


def a_secondary_pool_earns_from_the_very_first_block(chain):
    chain.mint(SIDE_POOL, BOB, 1).sync(SIDE_POOL, 7, 3 * UNITS_PER_COIN).mint(
        HUB_POOL, ALICE, 1
    ).sync(HUB_POOL, UNITS_PER_COIN, UNITS_PER_COIN)
    return {ALICE: 25, BOB: 75}


def a_thin_hub_pool_gives_no_price(chain):
    chain.mint(HUB_POOL, ALICE, 1).sync(HUB_POOL, UNITS_PER_COIN - 1, 1).mint(
        SIDE_POOL, BOB, 1
    ).sync(SIDE_POOL, 7, 50 * UNITS_PER_COIN)
    return {ALICE: 100, BOB: 0}


def locked_shares_do_not_dilute_and_a_pool_without_shares_is_worthless(chain):
    chain.mint(HUB_POOL, ZERO_ADDRESS, 1000).mint(HUB_POOL, ALICE, 10).sync(
        HUB_POOL, UNITS_PER_COIN, UNITS_PER_COIN
    )
    chain.at(30).burn(HUB_POOL, ALICE, 10)
    chain.at(80).mint(OLD_POOL, BOB, 1).emit(OLD_POOL, "AddLiquidity", BOB, 1, 1)
    return {ALICE: 30, BOB: 20}


def a_pool_that_overflows_after_the_cutoff_never_earns(chain):
    chain.mint(HUB_POOL, ALICE, 1).sync(HUB_POOL, UNITS_PER_COIN, 1)
    chain.mint(OLD_POOL, BOB, 1).emit(OLD_POOL, "AddLiquidity", BOB, 1, 1)
    chain.at(Terms.cutoff).sync(HUB_POOL, UNITS_PER_COIN, 10**29)
    return {ALICE: 0, BOB: 100}


def early_dust_does_not_drown_later_rewards(chain):
    chain.mint(HUB_POOL, ALICE, 1).sync(HUB_POOL, 1, 1)
    chain.at(10).mint(HUB_POOL, BOB, 10**28).sync(HUB_POOL, 10**28, 1)
    chain.at(70).burn(HUB_POOL, BOB, 10**28).sync(HUB_POOL, 1, 1)
    return {ALICE: 40, BOB: 60}


def an_absurd_price_leaves_no_trace_once_it_is_gone(chain):
    chain.mint(HUB_POOL, ALICE, 1).sync(HUB_POOL, 10**28 + 1, 3).mint(
        SIDE_POOL, BOB, 1
    ).sync(SIDE_POOL, 7, 10**28 + 7)
    chain.at(5).sync(HUB_POOL, 10**28 + 1, 7)
    chain.at(10).sync(HUB_POOL, 5, 3)
    return {ALICE: 90, BOB: 10}


def a_price_too_large_for_a_decimal_still_values_a_pool(chain):
    chain.v2_pool(FARM, HUB, X).sync(FARM, 9 * 10**28, 0).mint(
        HUB_POOL, ALICE, 1
    ).sync(HUB_POOL, 9 * 10**28, 1)
    chain.at(10).mint(SIDE_POOL, BOB, 1).sync(SIDE_POOL, 7, 1)
    return {ALICE: 10 + 30, BOB: 60}


def stakers_split_each_credit_by_the_stakes_before_it(chain):
    chain.mint(HUB_POOL, FARM, 1).sync(HUB_POOL, UNITS_PER_COIN, UNITS_PER_COIN)
    chain.at(10).mint(HUB_POOL, FARM, 1).emit(FARM, "Staked", ALICE, 1)
    chain.at(40).mint(HUB_POOL, FARM, 2).emit(FARM, "Staked", BOB, 2)
    return {ALICE: 30 + 20, BOB: 40}


def a_front_stakes_for_its_vault_and_an_excluded_contract_keeps_its_reward(chain):
    chain.mint(HUB_POOL, VAULT, 1).mint(HUB_POOL, EXCLUDED_STAKING, 2).mint(
        HUB_POOL, ROUTER, 1
    )
    chain.sync(HUB_POOL, UNITS_PER_COIN, UNITS_PER_COIN)
    chain.emit(FRONT, "FrontStaked", ALICE, 1, 1, 96, 0).emit(
        EXCLUDED_STAKING, "Staked", BOB, 1
    )
    return {ALICE: 25, EXCLUDED_STAKING: 50}


CASES = {
    case.__name__: case
    for case in (
        holders_share_a_pool_by_their_shares,
        a_secondary_pool_is_valued_through_its_linking_token,
        an_idle_secondary_pool_follows_the_price,
        a_secondary_pool_earns_from_the_very_first_block,
        a_thin_hub_pool_gives_no_price,
        locked_shares_do_not_dilute_and_a_pool_without_shares_is_worthless,
        a_pool_that_overflows_after_the_cutoff_never_earns,
        early_dust_does_not_drown_later_rewards,
        an_absurd_price_leaves_no_trace_once_it_is_gone,
        a_price_too_large_for_a_decimal_still_values_a_pool,
        stakers_split_each_credit_by_the_stakes_before_it,
        a_front_stakes_for_its_vault_and_an_excluded_contract_keeps_its_reward,
    )
}


@pytest.fixture(scope="module")
def worked_cases(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("worked")

    def check_case(name):
        chain = build_exchange_chain()
        expected = CASES[name](chain) | {ZERO_ADDRESS: 0}
        earnings_df = Distribution.open(
            spark, chain.write(base_dir / name)
        ).provider_earnings
        assert collect_dict(earnings_df, "address", "earnings") == pytest.approx(
            expected, rel=1e-12, abs=0
        )

    return run_cases(request, check_case)


@pytest.mark.parametrize("name", CASES)
def test_provider_earnings(worked_cases, name):
    worked_cases[name].result()
