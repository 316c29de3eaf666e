"""Sanity checks on a finished distribution."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import double, quote
from tallyhouse.functions.words import is_address
from tallyhouse.terms import Terms


def payout_audit(
    payouts: DataFrame,
    contracts: DataFrame,
    groups: Mapping[str, DataFrame],
    terms: Terms,
    expected_counts: Mapping[str, int] | None = None,
) -> DataFrame:
    """Return one row per test_case with its test_value and whether it passes. Failed checks do not raise.

    Four checks run in a single pass over the payouts. Each of `groups` also gets a row count check:
    it must match its expected count, or be non-empty if none is given.
    """
    expected_counts = expected_counts or {}
    if unknown_groups := set(expected_counts) - set(groups):
        raise ValueError(f"no such group to count: {', '.join(sorted(unknown_groups))}")
    payout_checks = (
        payouts.join(
            contracts.selectExpr("contract AS address", "contract"), "address", "left"
        )
        .selectExpr(
            f"count_if(({is_address('address')}) IS NOT TRUE) AS invalid",
            "count(contract) AS contracts",
            "sum(earnings) AS paid",
            "min(earnings) AS least",
        )
        .selectExpr(f"""stack(4,
                'valid_addresses', double(invalid), invalid = 0,
                'no_contracts', double(contracts), contracts = 0,
                'total_paid', paid, round(paid) <=> round({double(terms.total_reward)}),
                'minimum_payout', least, least <=> {double(terms.user_reward)}
            ) AS (test_case, test_value, passes)""")
    )
    count_checks = (
        group.selectExpr(
            quote(name),
            "double(count(*))",
            (
                f"count(*) = {int(expected_counts[name])}"
                if name in expected_counts
                else "count(*) > 0"
            ),
        )
        for name, group in groups.items()
    )
    return reduce(DataFrame.union, count_checks, payout_checks)
