"""Resolve each pool's *linking token*: the token used to value its liquidity.

A *hub pool* pairs the hub token with another token and so prices that token. A *secondary
pool* does not hold the hub token, and is valued through whichever of its tokens usually had more
hub pool liquidity. A v1 pool holds the native coin directly and needs no linking token.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import exprs, quote
from tallyhouse.functions.times import END_OF_TIME
from tallyhouse.operators.ledger import LEDGER_ORDER, POSITION_KEY, TIME_ORDER
from tallyhouse.operators.scan import RunningSum, with_running_aggregates

LINK_COLUMNS = ("kind", "linking_token", "market")


def pool_kind_expr(hub_token: str) -> str:
    """Return SQL that classifies a ledger row's pool as 'v1', 'hub' or 'secondary' based on its tokens."""
    has_hub_token = f"{quote(hub_token)} IN (token0, token1)"
    return f"CASE WHEN token0 = '' THEN 'v1' WHEN {has_hub_token} THEN 'hub' ELSE 'secondary' END"


def non_hub_side_expr(
    hub_token: str, side0: str = "token0", side1: str = "token1"
) -> str:
    """Return SQL that selects whichever of `side0` and `side1` belongs to a hub pool's non-hub token."""
    return f"IF(token0 = {quote(hub_token)}, {side1}, {side0})"


def select_link_inputs(ledger: DataFrame, hub_token: str) -> DataFrame:
    """Select the ledger rows and columns that `secondary_links` reads."""
    kind_expr = pool_kind_expr(hub_token)
    return ledger.filter(
        f"{kind_expr} = 'secondary' OR ({kind_expr} = 'hub' AND hub_delta != 0)"
    ).select(*LEDGER_ORDER, *POSITION_KEY, "token0", "token1", "hub_delta")


def secondary_links(ledger: DataFrame, hub_token: str) -> DataFrame:
    """Choose each secondary pool's linking token by majority vote and return it with the vote counts.

    A token's *depth* is the total hub reserve of its hub pools. Each ledger row of a secondary pool,
    and each of its closing positions, votes for token0 if token0's depth is at least token1's
    at that time. token0 needs a strict majority to win.
    """
    pool_columns = ("pool", "token0", "token1")
    secondary_rows = ledger.filter(f"{pool_kind_expr(hub_token)} = 'secondary'")
    # Both legs of a transfer have the same depths, so keep only the debit and count it twice.
    row_votes = secondary_rows.filter("leg <= 0").selectExpr(
        *pool_columns, *TIME_ORDER, "IF(leg < 0, 2L, 1L) AS votes"
    )
    closing_votes = secondary_rows.groupBy(*pool_columns).agg(
        *exprs(
            f"{END_OF_TIME} AS block_timestamp",
            "0L AS log_index",
            "count(DISTINCT address) AS votes",
        )
    )
    depth_lookups = row_votes.union(closing_votes).selectExpr(
        "*", "posexplode(array(token0, token1)) AS (side, token)"
    )
    depth_changes = ledger.filter(
        f"{pool_kind_expr(hub_token)} = 'hub' AND hub_delta != 0"
    ).selectExpr(f"{non_hub_side_expr(hub_token)} AS token", *TIME_ORDER, "hub_delta")
    combined = depth_lookups.unionByName(depth_changes, allowMissingColumns=True)
    return (
        with_running_aggregates(
            combined,
            ["token"],
            [*TIME_ORDER, "pool", "side"],
            depth=RunningSum("hub_delta"),
        )
        .filter("pool IS NOT NULL")
        .groupBy(*pool_columns, *TIME_ORDER, "votes")
        .agg(*exprs("coalesce(sum(IF(side = 0, depth, -depth)), 0) >= 0 AS for_token0"))
        .groupBy(*pool_columns)
        .agg(
            *exprs(
                "sum(IF(for_token0, votes, 0)) AS votes0",
                "sum(IF(for_token0, 0, votes)) AS votes1",
            )
        )
        .selectExpr(
            "pool",
            "'secondary' AS kind",
            "IF(votes0 > votes1, token0, token1) AS linking_token",
            "votes0",
            "votes1",
        )
    )


def linking_tokens(ledger: DataFrame, links: DataFrame, hub_token: str) -> DataFrame:
    """Return the kind and linking token of every pool in the ledger, given the secondary pools' `links`."""
    direct_links = (
        ledger.selectExpr(
            "pool",
            f"{pool_kind_expr(hub_token)} AS kind",
            f"{non_hub_side_expr(hub_token)} AS linking_token",
        )
        .filter("kind != 'secondary'")
        .distinct()
    )
    return direct_links.selectExpr("*", "0L AS votes0", "0L AS votes1").unionByName(
        links
    )


def with_links(ledger: DataFrame, links: DataFrame, hub_token: str) -> DataFrame:
    """Add kind, linking_token, market and token_delta (the change in the linking token's reserve) to the ledger.

    A `market` is the set of pools that share a price: those with the same linking token, or a single v1 pool.
    A v1 pool's share token can itself be a linking token, so v1 market keys are prefixed to avoid collisions.
    """
    links_via_token0 = f"linking_token = token0 AND token0 != {quote(hub_token)}"
    return (
        ledger.join(
            links.selectExpr("pool", "linking_token AS voted_token"), "pool", "left"
        )
        .selectExpr(
            "* EXCEPT (voted_token)",
            f"{pool_kind_expr(hub_token)} AS kind",
            f"coalesce(voted_token, {non_hub_side_expr(hub_token)}) AS linking_token",
        )
        .selectExpr(
            "*",
            "IF(kind = 'v1', concat('v1:', pool), linking_token) AS market",
            f"IF({links_via_token0}, reserve0_delta, reserve1_delta) AS token_delta",
        )
    )
