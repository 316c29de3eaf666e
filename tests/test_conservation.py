"""Every second of reward is accounted for at each level, on several awkward ledgers.

Negative share balances can make single amounts dwarf their total, so the tolerance of a sum follows its gross terms.
"""

from __future__ import annotations

from math import fsum

import pytest

from tallyhouse.operators.accrual import pool_rewards
from tallyhouse.plans.distribution import Distribution
from tallyhouse.quality.rewards import reconcile_rewards
from tallyhouse.sources.scratch import materialize
from tests.awkward import build_edge_case_chain
from tests.background import run_cases
from tests.frames import collect_dict, collect_tuples

RELATIVE_ERROR = 1e-12


def column(rows, name):
    return [value for (value,) in collect_tuples(rows.selectExpr(name))]


@pytest.fixture(scope="module")
def seeded_cases(request, spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("seeded")

    def check(seed):
        plan = Distribution.open(
            spark, build_edge_case_chain(seed).write(folder / str(seed))
        )
        credits = materialize(plan.position_credits)
        blocks = plan.block_states
        reconciled = reconcile_rewards(
            credits, blocks, plan.stake_events, plan.history.protocol_contracts
        )
        buckets = collect_dict(reconciled, "bucket", "amount")
        moments = column(plan.pool_ledger, "unix_seconds(block_timestamp)")
        seconds = max(moments) - min(moments)
        by_pool = column(pool_rewards(blocks), "reward")
        earned = column(credits, "earned")
        paid = column(plan.provider_earnings, "earnings")

        def about(total, terms):
            return pytest.approx(
                total, abs=RELATIVE_ERROR * fsum(map(abs, terms)), rel=0
            )

        assert fsum(by_pool) == about(seconds - buckets["no_value"], by_pool)
        assert fsum(buckets.values()) == about(seconds, earned)
        assert buckets["direct"] + buckets["stakers"] == about(
            fsum(paid), earned + paid
        )

    return run_cases(request, check)


@pytest.mark.parametrize("name", [1, 2, 3, 4])
def test_rewards_add_up_to_the_seconds_that_passed(seeded_cases, name):
    seeded_cases[name].result()
