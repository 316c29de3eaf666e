"""Tests for graph jobs on topologies that are rare in typical ledgers: long chains, cycles and hubs."""

from __future__ import annotations

from datetime import timedelta
from itertools import combinations
from random import Random

from tallyhouse.graph import funding, nested_staking, overlap, price_paths
from tests.chain import START
from tests.frames import create_df, collect_dict


def test_funding_clusters_span_long_chains_and_cycles_but_exclude_services(spark):
    funders = {f"chain {i:02}": f"chain {i + 1:02}" for i in range(40)}
    funders |= {f"ring {i}": f"ring {(i + 1) % 7}" for i in range(7)} | {
        "a tail": "ring 3"
    }
    funders |= {f"family {i}": "parent" for i in range(3)}
    funders |= {f"client {i}": "service" for i in range(4)}
    users_df = create_df(
        spark, "address STRING", [(user,) for user in [*funders, "loner"]]
    )
    fundings_df = create_df(spark, "address STRING, funder STRING", funders.items())
    clusters_df = funding.build_funding_clusters(users_df, fundings_df, max_funded=3)
    expected_by_prefix = {
        "chain": ("chain 00", 40),
        "ring": ("a tail", 8),
        "a": ("a tail", 8),
        "family": ("family 0", 3),
    }
    assert collect_dict(clusters_df, "address", "(cluster_id, cluster_users)") == {
        user: expected_by_prefix.get(user.split()[0], (user, 1))
        for user in [*funders, "loner"]
    }


def test_token_price_uses_most_liquid_pool_among_shortest_paths(spark):
    snapshots = [
        (1, 0, "shallow", "hub", "a", 10, 1),
        (1, 1, "deep", "a", "hub", 50, 100),
        (1, 2, "equally deep", "a", "hub", 1, 100),
        (1, 3, "direct", "hub", "b", 1, 1),
        (1, 4, "detour", "a", "b", 9000, 1),
        (1, 5, "onward", "c", "a", 4, 6),
        (1, 6, "emptied", "c", "d", 1, 1),
        (2, 0, "emptied", "c", "d", 1, 0),
    ]
    schema = """block_number LONG, log_index LONG, pool STRING,
        token0 STRING, token1 STRING, reserve0 LONG, reserve1 LONG"""
    prices_df = price_paths.compute_multi_hop_prices(
        create_df(spark, schema, snapshots), "hub"
    )
    assert collect_dict(prices_df, "token", "(hops, via_pool, price)") == {
        "hub": (0, None, 1),
        "a": (1, "deep", 2),
        "b": (1, "direct", 1),
        "c": (2, "onward", 3),
    }


def test_reward_in_staking_cycle_stops_propagating_after_ten_splits(spark):
    staking_edges = [("one", "other"), ("one", "owner"), ("other", "one")]
    stakes_df = create_df(
        spark,
        "staking_contract STRING, staker STRING, block_timestamp TIMESTAMP, log_index LONG, stake_delta DECIMAL(38,0)",
        [(*edge, START, log_index, 1) for log_index, edge in enumerate(staking_edges)],
    )
    credits_df = create_df(
        spark,
        "staking_contract STRING, block_timestamp TIMESTAMP, log_index LONG, earned DOUBLE",
        [("one", START + timedelta(seconds=1), 0, 32.0)],
    )
    rewards_df = (
        nested_staking.distribute_staker_rewards(credits_df, stakes_df)
        .groupBy("staker")
        .sum("reward")
    )
    assert collect_dict(rewards_df, "staker", "`sum(reward)`") == {
        "owner": 31,
        "one": 1,
        "other": 0,
    }


def test_credit_joins_only_contracts_staked_at_credit_time(spark):
    """Each of 40 vaults is the sole staker in turn, so 40 credits produce 40 allocations rather than 40 * 40."""
    vaults = [f"vault {i}" for i in range(40)]
    stakes_df = create_df(
        spark,
        "staking_contract STRING, staker STRING, block_timestamp TIMESTAMP, log_index LONG, stake_delta DECIMAL(38,0)",
        [
            ("farm", vault, START + timedelta(seconds=3 * i + delay), 0, delta)
            for i, vault in enumerate(vaults)
            for delay, delta in ((0, 5), (2, -5))
        ],
    )
    credits_df = create_df(
        spark,
        "staking_contract STRING, block_timestamp TIMESTAMP, log_index LONG, earned DOUBLE",
        [("farm", START + timedelta(seconds=3 * i + 1), 0, i + 1.0) for i in range(40)],
    )
    contracts_df = create_df(spark, "staker STRING", zip(vaults))
    allocations_df = nested_staking._split_credits_to_contracts(
        credits_df, stakes_df, contracts_df
    )
    assert collect_dict(allocations_df, "staking_contract", "earned") == {
        vault: i + 1 for i, vault in enumerate(vaults)
    }


def test_similar_pools_match_brute_force_comparison(spark, monkeypatch):
    monkeypatch.setattr(overlap, "POOLS_PER_SALT", 7)
    rng = Random(0)
    pools = {
        f"pool {i:02}": {
            "everywhere",
            *map(str, rng.sample(range(60), rng.choice([1, 2, 3, 4, 9, 25]))),
        }
        for i in range(60)
    }
    jaccard_by_pair = {
        (pool_a, pool_b): len(pools[pool_a] & pools[pool_b])
        / len(pools[pool_a] | pools[pool_b])
        for pool_a, pool_b in combinations(
            [pool for pool, members in pools.items() if len(members) >= 3], 2
        )
    }
    memberships = [(pool, member) for pool in pools for member in pools[pool]]
    providers_df = create_df(spark, "pool STRING, address STRING", memberships)
    actual = collect_dict(
        overlap.find_similar_pools(providers_df), "(pool_a, pool_b)", "similarity"
    )
    assert actual == {
        pair: similarity
        for pair, similarity in jaccard_by_pair.items()
        if similarity >= 0.2
    }
