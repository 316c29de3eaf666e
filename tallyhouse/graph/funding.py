"""Cluster users by the addresses that first funded them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import exprs
from tallyhouse.functions.times import is_before
from tallyhouse.operators.skew import prepare_lookup
from tallyhouse.sources.scratch import materialize

# An address that funds more users than this is treated as a service, and its funding edges are dropped.
MAX_FUNDED_USERS = 30


def find_first_fundings(
    traces: DataFrame, users: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return the funder and amount of each user's first incoming direct coin transfer before the cutoff, if any."""
    return (
        traces.filter(
            f"""{is_before(cutoff)} AND trace_address IS NULL AND call_type = 'call'
                AND status = 1 AND value > 0 AND from_address != to_address"""
        )
        .join(users.selectExpr("address AS to_address"), "to_address", "left_semi")
        .groupBy(*exprs("to_address AS address"))
        .agg(*exprs("min(struct(block_number, from_address, value)) AS first"))
        .selectExpr("address", "first.from_address AS funder", "first.value AS funding")
    )


def build_funding_clusters(
    users: DataFrame, fundings: DataFrame, max_funded: int = MAX_FUNDED_USERS
) -> DataFrame:
    """Return each user's cluster id (smallest user address) and cluster size. Inputs should be materialized."""
    services = (
        fundings.groupBy("funder")
        .agg(*exprs("count(*) AS funded_users"))
        .filter(f"funded_users > {max_funded}")
    )
    edges = fundings.join(prepare_lookup(services), "funder", "left_anti").selectExpr(
        "address", "funder AS parent"
    )
    labelled_users = users.join(components(edges), "address", "left")
    members = materialize(
        labelled_users.selectExpr(
            "address", "coalesce(component, address) AS component"
        )
    )
    clusters = members.groupBy("component").agg(
        *exprs("min(address) AS cluster_id", "count(*) AS cluster_users")
    )
    return members.join(prepare_lookup(clusters), "component").drop("component")


def components(edges: DataFrame) -> DataFrame:
    """Label each address with its connected `component`. Every address must have at most one parent.

    With roots treated as self-loops, every parent chain ends in a cycle and each component has
    exactly one cycle. Pointer jumping doubles the lookahead distance on each iteration while
    tracking the minimum address along the path. Labels converge to the minimum address in the
    cycle, and the number of iterations is logarithmic in the length of the longest path.
    """
    nodes = materialize(
        edges.selectExpr("stack(2, address, parent, parent, NULL) AS (address, parent)")
        .groupBy("address")
        .agg(*exprs("coalesce(max(parent), address) AS parent"))
        .selectExpr("address", "parent", "parent AS ahead", "address AS least")
    )
    while True:
        ancestors = nodes.selectExpr(
            "address AS ahead", "ahead AS further", "least AS component"
        )
        nodes = materialize(
            nodes.drop("component")
            .join(ancestors, "ahead")
            .selectExpr(
                "address",
                "parent",
                "further AS ahead",
                "least(least, component) AS least",
                "component",
            )
        )
        parents = nodes.selectExpr("address AS parent", "component AS parent_component")
        if (
            nodes.join(parents, "parent")
            .filter("component != parent_component")
            .isEmpty()
        ):
            return nodes.selectExpr("address", "component")
