"""Tests for grants, the provider reward budget and the payout audit."""

from __future__ import annotations

from datetime import datetime

import pytest

from tallyhouse.operators import audit, payouts
from tallyhouse.terms import Terms
from tests.chain import ROUTER, address
from tests.frames import create_df, collect_dict

TERMS = Terms(total_reward=1000, user_reward=10, collectible_reward=100)
ALICE, BOB = map(address, ["alice", "bob"])


def create_address_df(spark, addresses, column="address"):
    return create_df(spark, f"{column} STRING", [(addr,) for addr in addresses])


def compute_payouts(spark, users, collectors, provider_earnings, terms=TERMS):
    earnings_df = create_df(
        spark, "address STRING, earnings DOUBLE", provider_earnings.items()
    )
    entitlements_df = payouts.entitlements(
        create_address_df(spark, users),
        create_address_df(spark, collectors),
        earnings_df,
    )
    return collect_dict(
        payouts.address_payouts(entitlements_df, terms),
        "address",
        "(earnings, reasons)",
    )


def test_providers_share_budget_remaining_after_grants(spark):
    assert compute_payouts(
        spark, ["a", "b"], ["b", "c"], {"b": 3.0, "d": 1.0, "e": 0.0}
    ) == {
        "a": (10, "user"),
        "b": (10 + 100 + 570, "collectible,lp,user"),
        "c": (100, "collectible"),
        "d": (10 + 190, "lp,user"),
        "e": (10, "lp,user"),
    }


def test_empty_recipient_group_uses_no_budget(spark):
    assert compute_payouts(spark, [], [], {"a": 2.0}) == {"a": (1000, "lp,user")}


def test_providers_without_earnings_get_only_the_grant(spark):
    assert compute_payouts(spark, [], [], {"a": 0.0}) == {"a": (10, "lp,user")}


def test_provider_budget_can_be_negative(spark):
    assert compute_payouts(spark, [], ["b"], {"a": 1.0}, Terms(total_reward=900))[
        "a"
    ] == (-100, "lp,user")


def run_payout_audit(spark, earnings, expected_counts=None):
    payouts_df = create_df(spark, "address STRING, earnings DOUBLE", earnings.items())
    checks_df = audit.payout_audit(
        payouts_df,
        create_address_df(spark, [ROUTER], "contract"),
        {"users": payouts_df},
        TERMS,
        expected_counts,
    )
    return collect_dict(checks_df, "test_case", "(test_value, passes)")


def test_valid_payouts_pass_audit(spark):
    assert all(
        passes
        for _, passes in run_payout_audit(
            spark, {ALICE: 10.0, BOB: 989.9999}, {"users": 2}
        ).values()
    )


def test_each_violation_fails_its_audit_check(spark):
    assert run_payout_audit(
        spark, {ALICE + "\n": 9.0, BOB.upper(): 10.0, ROUTER: 11.0}, {"users": 2}
    ) == {
        "valid_addresses": (2, False),
        "no_contracts": (1, False),
        "total_paid": (30, False),
        "minimum_payout": (9, False),
        "users": (3, False),
    }


def test_empty_payouts_fail_audit_with_false_instead_of_null(spark):
    checks = run_payout_audit(spark, {})
    assert checks["total_paid"] == checks["minimum_payout"] == (None, False)
    assert checks["users"] == (0, False)


def test_audit_rejects_unknown_group_name(spark):
    with pytest.raises(ValueError, match="usres"):
        run_payout_audit(spark, {}, {"usres": 1})


def test_cutoff_requires_time_zone():
    with pytest.raises(ValueError, match="time zone"):
        Terms(cutoff=datetime(2020, 9, 1))
