"""Evaluate multiple sets of terms against one history, reusing computation that is independent of the terms."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from tallyhouse.concurrency import map_concurrently
from tallyhouse.functions.sql import quote
from tallyhouse.operators import accrual, payouts, valuation
from tallyhouse.plans.distribution import Distribution
from tallyhouse.plans.history import HistoryPlan
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.stages import StageStore
from tallyhouse.terms import Terms


def compute_scenario_payouts(
    history: HistoryPlan, scenario_terms: Sequence[Terms]
) -> list[DataFrame]:
    """Compute the address payouts for each set of terms.

    The raw logs are decoded once, and rewards are accrued once per cutoff and price floor,
    because the payout amounts only affect the final step.
    """

    def get_accrual_terms(terms: Terms) -> Terms:
        return Terms(cutoff=terms.cutoff, price_floor_coins=terms.price_floor_coins)

    max_cutoff_plan = Distribution(
        history, max(scenario_terms, key=lambda terms: terms.cutoff)
    )
    plans = {
        get_accrual_terms(terms): max_cutoff_plan.under(get_accrual_terms(terms))
        for terms in scenario_terms
    }
    entitlements = dict(
        zip(
            plans,
            map_concurrently(
                history.raw.spark, lambda plan: plan.entitlements, plans.values()
            ),
        )
    )
    return [
        payouts.address_payouts(entitlements[get_accrual_terms(terms)], terms)
        for terms in scenario_terms
    ]


def store_scenarios(
    history: HistoryPlan, scenarios: Mapping[str, Terms], output_path: str
) -> DataFrame:
    """Write the payouts of the named scenarios to `payout_scenarios`, partitioned by scenario."""
    labeled_payouts = (
        table.selectExpr(f"{quote(name)} AS scenario", "*")
        for name, table in zip(
            scenarios, compute_scenario_payouts(history, list(scenarios.values()))
        )
    )
    store = StageStore(
        history.raw.spark,
        output_path,
        {name: terms.as_json() for name, terms in scenarios.items()},
    )
    return store.write(
        "payout_scenarios",
        reduce(DataFrame.union, labeled_payouts),
        partition_by=["scenario"],
    )


def pool_rewards_by_floor(plan: Distribution, floors: Sequence[int]) -> DataFrame:
    """Compute each pool's reward per price floor. Links and balances are independent of the floor and built once."""
    balances = materialize(plan.block_balances)

    def compute_rewards(floor_coins: int) -> DataFrame:
        block_states = materialize(valuation.block_states(balances, floor_coins))
        return accrual.pool_rewards(block_states).selectExpr(
            f"{int(floor_coins)} AS floor_coins", "*"
        )

    return reduce(
        DataFrame.union, map_concurrently(plan.raw.spark, compute_rewards, floors)
    )
