"""Graph queries over addresses, tokens and pools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.times import is_before
from tallyhouse.graph import funding, nested_staking, overlap, price_paths, rank
from tallyhouse.operators import staking
from tallyhouse.plans.distribution import Distribution
from tallyhouse.plans.history import HistoryPlan
from tallyhouse.sources.raw import RawLedger
from tallyhouse.sources.scratch import materialize
from tallyhouse.terms import DEFAULT_TERMS, Terms


def nested_provider_earnings(
    spark: SparkSession, input_folder: str, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Compute provider earnings, propagating rewards through nested staking contracts."""
    plan = Distribution.open(spark, input_folder, terms)
    contract_credits = plan.contract_credits
    stakes = plan.stake_events
    staker_rewards = nested_staking.distribute_staker_rewards(contract_credits, stakes)
    return staking.provider_earnings(
        staker_rewards, plan.position_credits, stakes, plan.history.protocol_contracts
    )


def multi_hop_prices(
    spark: SparkSession, input_folder: str, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Compute prices at the cutoff for all tokens connected to the hub token by a path of pools."""
    history = HistoryPlan(spark, input_folder)
    return price_paths.compute_multi_hop_prices(
        history.exact_syncs.filter(is_before(terms.cutoff)), history.hub_token
    )


def funding_clusters(
    spark: SparkSession, input_folder: str, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Cluster users by their first funders to detect a single owner collecting many user grants."""
    plan = Distribution.open(spark, input_folder, terms)
    users = materialize(plan.protocol_users)
    return funding.build_funding_clusters(
        users,
        materialize(funding.find_first_fundings(plan.raw.traces, users, terms.cutoff)),
    )


def address_rank(
    spark: SparkSession, input_folder: str, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Run PageRank on the pre-cutoff transfer graph to distinguish established accounts from throwaway ones."""
    return rank.page_rank(
        rank.build_transfer_edges(
            RawLedger(spark, input_folder).transfers_before(terms.cutoff)
        )
    )


def pool_overlap(
    spark: SparkSession, input_folder: str, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Return pairs of pools that have at least 20% of their providers in common."""
    plan = Distribution.open(spark, input_folder, terms)
    return overlap.find_similar_pools(
        overlap.get_pool_providers(plan.share_legs, plan.history.protocol_contracts)
    )
