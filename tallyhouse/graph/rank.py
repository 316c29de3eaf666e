"""PageRank for addresses in the token transfer graph."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import double, exprs
from tallyhouse.functions.words import is_zero_address
from tallyhouse.operators.transfers import IS_VALID_TRANSFER
from tallyhouse.sources.scratch import materialize


def build_transfer_edges(transfers: DataFrame) -> DataFrame:
    """Return distinct sender-to-receiver edges for valid transfers, excluding self-transfers, mints and burns."""
    return (
        transfers.filter(
            f"""{IS_VALID_TRANSFER} AND from_address != to_address
                AND NOT {is_zero_address("from_address")} AND NOT {is_zero_address("to_address")}"""
        )
        .selectExpr("from_address AS address", "to_address AS receiver")
        .distinct()
    )


def page_rank(
    edges: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute each address's PageRank score. Dangling nodes redistribute their score uniformly.

    A score is the sum of incoming contributions (`received`) plus a uniform base score. Scores
    sum to 1, so the base score is the remaining mass divided by the number of nodes.
    """
    edges = materialize(edges)
    nodes = materialize(
        edges.selectExpr("stack(2, address, 1L, receiver, 0L) AS (address, degree)")
        .groupBy("address")
        .agg(*exprs("sum(degree) AS degree", "0D AS received"))
    )

    def with_scores(df: DataFrame) -> DataFrame:
        base_score = df.selectExpr("try_divide(1 - sum(received), count(*))").scalar()
        return df.withColumn("score", df["received"] + base_score)

    for _ in range(iterations):
        contributions = edges.join(with_scores(nodes), "address").selectExpr(
            "receiver", "0L", f"{double(damping)} * score / degree"
        )
        nodes = materialize(
            nodes.selectExpr("address", "degree", "0D AS received")
            .union(contributions)
            .groupBy("address")
            .agg(*exprs("sum(degree) AS degree", "sum(received) AS received"))
        )
    return with_scores(nodes).selectExpr("address", "score")
