"""Find pools with similar sets of liquidity providers."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import exprs
from tallyhouse.functions.words import is_zero_address
from tallyhouse.operators.scan import RunningSum, with_running_aggregates
from tallyhouse.operators.skew import prepare_lookup, repartition_across_cores
from tallyhouse.operators.users import filter_external_addresses
from tallyhouse.sources.scratch import materialize

# Approximate number of a provider's candidate pools per salt bucket in the self-join.
POOLS_PER_SALT = 1000


def get_pool_providers(legs: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return distinct (pool, address) pairs for external addresses that ever received the pool's shares."""
    recipients = legs.filter(
        f"share_delta > 0 AND NOT {is_zero_address('address')}"
    ).selectExpr("pool", "address")
    return filter_external_addresses(recipients.distinct(), "address", contracts)


def find_similar_pools(
    providers: DataFrame, threshold: Fraction = Fraction(1, 5), min_providers: int = 3
) -> DataFrame:
    """Return all pool pairs whose provider sets have an exact Jaccard similarity of at least `threshold`.

    Uses a prefix-filtered similarity join (Xiao et al., "Efficient Similarity Joins for Near
    Duplicate Detection", 2008). With each pool's providers sorted by ascending frequency, a similar
    pair must share a provider in both prefixes. High-frequency providers sort last, so they only
    generate candidates among pools small enough that one shared provider nearly meets the threshold.
    """
    providers = materialize(providers)
    pool_sizes = (
        providers.groupBy("pool")
        .agg(*exprs("count(*) AS size"))
        .filter(f"size >= {min_providers}")
    )
    frequencies = (
        providers.groupBy("address")
        .agg(*exprs("count(*) AS reach"))
        .filter("reach > 1")
    )
    # Single-pool providers count toward the pool's size but can't be part of any intersection.
    shared = materialize(
        providers.join(prepare_lookup(pool_sizes), "pool").join(
            prepare_lookup(frequencies), "address"
        )
    )
    members = shared.selectExpr("pool", "address")
    return (
        _find_candidate_pairs(shared, threshold)
        .join(members.withColumnRenamed("pool", "small"), "small")
        .join(
            members.withColumnRenamed("pool", "large"),
            ["large", "address"],
            "left_semi",
        )
        .groupBy("small", "large", "both_sizes")
        .agg(*exprs("count(*) AS common"))
        .filter(_meets_jaccard_threshold("common", "both_sizes", threshold))
        .selectExpr(
            "least(small, large) AS pool_a",
            "greatest(small, large) AS pool_b",
            "common / (both_sizes - common) AS similarity",
        )
    )


def _find_candidate_pairs(shared: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate candidate (small, large) pool pairs using prefix and positional filtering.

    A pair must share a provider with enough providers remaining in both lists to meet the threshold.
    """
    ranked = with_running_aggregates(
        shared,
        ["pool"],
        ["reach", "address"],
        backward=True,
        like=shared,
        remain=RunningSum("1L"),
    )
    num_salts = f"ceil(reach / {POOLS_PER_SALT})"
    small_prefixes = ranked.filter(
        _meets_jaccard_threshold("remain", "2 * size", threshold)
    ).selectExpr(
        "address",
        f"pmod(xxhash64(pool), {num_salts}) AS salt",
        "struct(size, pool, remain) AS small",
    )
    large_prefixes = ranked.filter(
        _meets_jaccard_threshold("remain", "size + remain", threshold)
    ).selectExpr(
        "address",
        f"explode(sequence(0L, {num_salts} - 1)) AS salt",
        "struct(size, pool, remain) AS large",
    )
    size_sum = "small.size + large.size"
    return (
        repartition_across_cores(small_prefixes, "small")
        .join(large_prefixes, ["address", "salt"])
        .filter(
            f"small < large AND {_meets_jaccard_threshold('least(small.remain, large.remain)', size_sum, threshold)}"
        )
        .selectExpr(
            "small.pool AS small", "large.pool AS large", f"{size_sum} AS both_sizes"
        )
        .distinct()
    )


def _meets_jaccard_threshold(
    intersection_size: str, size_sum: str, threshold: Fraction
) -> str:
    """Build a predicate for Jaccard similarity >= `threshold` using only integer arithmetic."""
    return f"{threshold.denominator} * {intersection_size} >= {threshold.numerator} * ({size_sum} - {intersection_size})"
