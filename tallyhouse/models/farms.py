"""Detect likely Sybil farms: accounts run in bulk by one owner to collect the user grant repeatedly."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import exprs
from tallyhouse.functions.times import utc_day
from tallyhouse.operators.skew import prepare_lookup
from tallyhouse.sources.scratch import materialize

# Traits that scripted accounts tend to share: funding amount, first active day and activity counts.
TRAITS = {
    "funding": "CAST(funding AS STRING)",
    "timing": f"CAST({utc_day('first_contact')} AS STRING)",
    "behaviour": "concat_ws(' ', calls, transfers, contracts, active_days)",
}

FLAG_THRESHOLD = 0.5


def compute_farm_scores(
    activity: DataFrame, fundings: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Return each user's match count per trait and a farm_score from 0 to 1.

    A user's peer group (`circle`) is its funding cluster or, if it has none, all users with the same
    first funder. The `*_twins` columns count peers with the same trait value. Large groups contain
    chance matches, so each count is compared with the count expected from the value's frequency
    outside the group. farm_score is the fraction of matches not explained by chance, averaged over
    the traits so that a single coincidence cannot flag a user.
    """
    users = materialize(
        activity.join(clusters, "address")
        .join(fundings, "address", "left")
        .selectExpr(
            "address",
            "IF(cluster_users > 1, cluster_id, coalesce(funder, address)) AS circle",
            *(f"{trait_expr} AS {trait}" for trait, trait_expr in TRAITS.items()),
        )
    )
    stack_args = ", ".join(f"'{trait}', {trait}" for trait in TRAITS)
    traits = users.selectExpr(
        "address", "circle", f"stack({len(TRAITS)}, {stack_args}) AS (trait, value)"
    )
    return (
        traits.join(
            prepare_lookup(
                _count_trait_matches(users, traits.filter("value IS NOT NULL"))
            ),
            ["circle", "trait", "value"],
            "left",
        )
        .groupBy("address", "circle")
        .agg(
            *exprs(
                *(
                    f"coalesce(max(twins) FILTER (WHERE trait = '{trait}'), 0) AS {trait}_twins"
                    for trait in TRAITS
                ),
                "avg(1 - 1 / greatest(excess, 1D)) AS farm_score",
            )
        )
        .selectExpr("*", f"farm_score >= {FLAG_THRESHOLD} AS flagged")
    )


def _count_trait_matches(users: DataFrame, traits: DataFrame) -> DataFrame:
    """Return the match count and observed-to-expected ratio for each trait value shared within a peer group."""
    shared_values = (
        traits.groupBy("circle", "trait", "value")
        .agg(*exprs("count(*) AS alike"))
        .filter("alike > 1")
    )
    expected_matches_expr = (
        "(circle_users - 1) * (alike_anywhere - alike) / (all_users - circle_users + 1)"
    )
    global_counts = traits.groupBy("trait", "value").agg(
        *exprs("count(*) AS alike_anywhere")
    )
    group_sizes = users.groupBy("circle").agg(*exprs("count(*) AS circle_users"))
    return (
        shared_values.join(prepare_lookup(global_counts), ["trait", "value"])
        .join(prepare_lookup(group_sizes), "circle")
        .withColumn("all_users", users.selectExpr("count(*)").scalar())
        .selectExpr(
            "circle",
            "trait",
            "value",
            "alike - 1 AS twins",
            f"alike / (1 + {expected_matches_expr}) AS excess",
        )
    )
