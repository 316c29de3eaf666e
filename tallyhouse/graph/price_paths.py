"""Multi-hop pricing for tokens connected to the hub token only through a chain of pools."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import exprs, quote
from tallyhouse.sources.scratch import materialize


def compute_multi_hop_prices(snapshots: DataFrame, hub_token: str) -> DataFrame:
    """Return the hop count, pricing pool and price of each token reachable from the hub token.

    A pool is an edge if both reserves in its latest snapshot are positive. A breadth-first search
    prices each token through the most liquid pool connecting it to the previous level.
    """
    edges = materialize(_links(snapshots))
    seed_query = f"SELECT {quote(hub_token)} AS token, 0 AS hops, CAST(NULL AS STRING) AS via_pool, 1D AS price"
    levels = [materialize(snapshots.sparkSession.sql(seed_query))]
    while True:
        # A neighbour of the frontier is either unvisited or in one of the last two levels.
        visited = reduce(DataFrame.union, levels[-2:])
        next_level = materialize(
            edges.join(
                levels[-1].selectExpr("token AS near_token", "price"), "near_token"
            )
            .groupBy("token")
            .agg(
                *exprs(
                    "min(struct(-near_reserve * price AS minus_depth, pool, reserve)) AS best"
                )
            )
            .join(visited, "token", "left_anti")
            .selectExpr(
                "token",
                f"{len(levels)} AS hops",
                "best.pool AS via_pool",
                "-best.minus_depth / best.reserve AS price",
            )
        )
        if next_level.isEmpty():
            return reduce(DataFrame.union, levels)
        levels.append(next_level)


def _links(snapshots: DataFrame) -> DataFrame:
    """Return one edge in each direction for every pool whose latest reserves are both positive."""
    return (
        snapshots.groupBy("pool", "token0", "token1")
        .agg(*exprs("max(struct(block_number, log_index, reserve0, reserve1)) AS last"))
        .filter("last.reserve0 > 0 AND last.reserve1 > 0")
        .selectExpr(
            "pool",
            """stack(2, token0, double(last.reserve0), token1, double(last.reserve1),
                        token1, double(last.reserve1), token0, double(last.reserve0))
               AS (near_token, near_reserve, token, reserve)""",
        )
    )
