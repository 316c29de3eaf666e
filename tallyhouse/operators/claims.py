"""Convert payouts to indexed claims and build the Merkle tree that verifies them against a published root."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions import amounts
from tallyhouse.functions.sql import exprs
from tallyhouse.functions.words import WORD_HEX_DIGITS, word_to_text
from tallyhouse.operators.scan import RunningSum, with_running_aggregates
from tallyhouse.sources.scratch import materialize

# Number of tree levels that one task builds at a time, from 2^levels nodes.
SUBTREE_LEVELS = 10

LEAF_HASH_EXPR = "sha2(concat_ws(':', claim_index, address, earnings_hex), 256)"


def build_indexed_claims(published_payouts: DataFrame) -> DataFrame:
    """Return the non-zero published payouts with a zero-based claim_index in address order."""
    claims = materialize(published_payouts.filter("earnings_hex != '0x0'"))
    numbered_claims = with_running_aggregates(
        claims, [], ["address"], like=claims, place=RunningSum("1L")
    )
    return numbered_claims.selectExpr(
        "address", "place - 1 AS claim_index", "earnings", "earnings_hex", "reasons"
    )


def aggregate_claims(claims: DataFrame, *group_cols: str) -> DataFrame:
    """Return each group's claim count and exact total in base units as a decimal string."""
    part_cols = ("high", "middle", "low")
    return (
        claims.selectExpr(
            *group_cols,
            f"lpad(substr(earnings_hex, 3), {WORD_HEX_DIGITS}, '0') AS word",
        )
        .selectExpr(*group_cols, f"{word_to_text('word')} AS units")
        .groupBy(*group_cols)
        .agg(
            *exprs(
                "count(*) AS claims",
                *(
                    f"sum({part}) AS {name}"
                    for name, part in zip(part_cols, amounts.split_into_parts("units"))
                ),
            )
        )
        .selectExpr(
            *group_cols, "claims", f"{amounts.parts_to_text(*part_cols)} AS total_units"
        )
    )


def with_merkle_proofs(
    claims: DataFrame, subtree_levels: int = SUBTREE_LEVELS
) -> DataFrame:
    """Add the leaf hash, Merkle proof and Merkle root to each indexed claim.

    Nodes are paired from left to right, a parent is the hash of its two children in sorted order, and an
    unpaired node is promoted unchanged. A proof lists the sibling hashes from the leaf upward.
    """
    leaves = materialize(claims.selectExpr("*", f"{LEAF_HASH_EXPR} AS leaf"))
    paths = _build_merkle_paths(
        leaves.selectExpr("claim_index AS place", "leaf AS node"),
        leaves.count(),
        subtree_levels,
    )
    return leaves.join(
        paths.withColumnRenamed("place", "claim_index"), "claim_index"
    ).selectExpr(*leaves.columns, "proof", "root")


def find_invalid_proofs(claims_with_proofs: DataFrame) -> DataFrame:
    """Return claims whose recomputed leaf hash and proof do not reproduce the Merkle root."""
    return claims_with_proofs.filter(
        f"NOT aggregate(proof, {LEAF_HASH_EXPR}, (node, sibling) -> {_parent_hash('node', 'sibling')}) <=> root"
    )


def _parent_hash(left: str, right: str) -> str:
    return f"sha2(concat(least({left}, {right}), greatest({left}, {right})), 256)"


def _build_merkle_paths(
    nodes: DataFrame, node_count: int, subtree_levels: int
) -> DataFrame:
    """Return the proof and root for each node of a level by building subtrees and recursing on their roots."""
    left = "get(level, 2 * pair)"
    right = "get(level, 2 * pair + 1)"
    next_level_expr = f"""transform(sequence(0, (size(level) - 1) DIV 2),
                               pair -> IF({right} IS NULL, {left}, {_parent_hash(left, right)}))"""
    subtrees = (
        nodes.groupBy(*exprs(f"shiftright(place, {subtree_levels}) AS subtree"))
        .agg(*exprs("sort_array(collect_list(struct(place, node))).node AS bottom"))
        .selectExpr(
            "subtree",
            f"""aggregate(sequence(1, {subtree_levels}), array(bottom),
                          (built, step) -> concat(built, transform(slice(built, step, 1), level -> {next_level_expr})))
                AS levels""",
        )
    )
    subtree_count = -(-node_count // 2**subtree_levels)
    if subtree_count > 1:
        subtrees = materialize(subtrees)
        subtree_roots = subtrees.selectExpr(
            "subtree AS place", f"levels[{subtree_levels}][0] AS node"
        )
        upper_paths = _build_merkle_paths(
            subtree_roots, subtree_count, subtree_levels
        ).selectExpr("place AS subtree", "proof AS upper_proof", "root")
        subtrees = subtrees.join(upper_paths, "subtree")
    else:
        subtrees = subtrees.selectExpr(
            "*", "array() AS upper_proof", f"levels[{subtree_levels}][0] AS root"
        )
    siblings_expr = "array_compact(transform(levels, (level, depth) -> get(level, shiftright(nth, depth) ^ 1)))"
    return subtrees.selectExpr(
        "subtree",
        "upper_proof",
        "root",
        f"posexplode(transform(levels[0], (node, nth) -> {siblings_expr})) AS (nth, proof)",
    ).selectExpr(
        f"shiftleft(subtree, {subtree_levels}) + nth AS place",
        "concat(proof, upper_proof) AS proof",
        "root",
    )
