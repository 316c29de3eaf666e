"""Distributed connected components, computed without collecting the graph to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import exprs
from tallyhouse.llm.runtime import store


def find_connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return `node` and `root` (its component's smallest id) for each non-root node in `pairs_df` (two id columns).

    Edges point from the larger id to the smaller. In each iteration a node picks its smallest neighbour
    as its parent, reconnects its other neighbours to that parent, and points to its grandparent (pointer
    jumping). This preserves the components and roughly halves path lengths until each is a star. Edges
    are aggregated map-side, and joins are between materialized tables, so Spark can split skewed partitions.
    """
    endpoints_df = pairs_df.toDF("one", "other").filter("one != other")
    edges_df = store(
        endpoints_df.selectExpr(
            "greatest(one, other) AS node", "least(one, other) AS smaller"
        ).distinct()
    )
    while True:
        parents_df = store(
            edges_df.groupBy("node").agg(
                *exprs("min(smaller) AS parent", "count(*) > 1 AS forks")
            )
        )
        grandparents_df = parents_df.selectExpr(
            "node AS parent", "parent AS grandparent"
        )
        ancestors_df = parents_df.join(grandparents_df, "parent", "left")
        if not ancestors_df.filter("forks OR grandparent IS NOT NULL").count():
            return parents_df.selectExpr("node", "parent AS root")
        reparented_df = (
            edges_df.join(parents_df.filter("forks"), "node")
            .filter("smaller != parent")
            .select("smaller", "parent")
        )
        edges_df = store(
            ancestors_df.selectExpr("node", "ifnull(grandparent, parent) AS smaller")
            .union(reparented_df)
            .distinct()
        )
