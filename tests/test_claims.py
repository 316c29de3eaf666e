"""Tests for claim files and Merkle proofs, using a Python reference tree."""

from __future__ import annotations

import json
from hashlib import sha256

import pytest

from tallyhouse.operators import claims, payouts
from tallyhouse.plans import publishing
from tests.chain import address
from tests.frames import create_df, collect_dict, collect_tuples


def create_payouts_df(spark, count):
    """Create `count` claimable payouts, plus a dust payout and a negative payout that yield no claim."""
    reasons = ["user", "collectible,lp,user"]
    rows = [(address(str(i)), 400 + i * 7e9, reasons[i % 2]) for i in range(count)]
    rows += [(address("dust"), 4e-7, "user"), (address("debt"), -1.0, "lp,user")]
    return payouts.payouts_hex(
        create_df(spark, "address STRING, earnings DOUBLE, reasons STRING", rows)
    )


def digest(text):
    return sha256(text.encode()).hexdigest()


def build_reference_merkle_tree(leaves):
    """Return the Merkle proof for each leaf and the root hash."""
    level = [(leaf, [i]) for i, leaf in enumerate(leaves)]
    proofs = [[] for _ in leaves]
    while len(level) > 1:
        parents = []
        for (left, left_indices), (right, right_indices) in zip(
            level[::2], level[1::2]
        ):
            for i in left_indices + right_indices:
                proofs[i].append(right if i in left_indices else left)
            parents.append(
                (digest("".join(sorted([left, right]))), left_indices + right_indices)
            )
        level = parents + level[2 * len(parents) :]
    return proofs, level[0][0]


@pytest.mark.parametrize(
    ("count", "subtree_levels"), [(1, 10), (16, 2), (17, 2), (43, 10), (43, 3)]
)
def test_proofs_are_independent_of_subtree_partitioning(spark, count, subtree_levels):
    rows = sorted(
        claims.with_merkle_proofs(
            claims.build_indexed_claims(create_payouts_df(spark, count)), subtree_levels
        ).collect()
    )
    leaves = [
        digest(f"{i}:{row.address}:{row.earnings_hex}") for i, row in enumerate(rows)
    ]
    proofs, root = build_reference_merkle_tree(leaves)
    assert len(rows) == count
    assert [(row.leaf, row.proof, row.root) for row in rows] == [
        (*claim, root) for claim in zip(leaves, proofs)
    ]


def test_publishes_root_with_exact_total(spark, tmp_path):
    proofs_df = publishing.publish_proofs(create_payouts_df(spark, 20), str(tmp_path))
    rows = proofs_df.collect()
    total = sum(int(row.earnings_hex, 16) for row in rows)
    assert collect_tuples(spark.read.parquet(str(tmp_path / "claim_root"))) == [
        (rows[0].root, 20, str(total))
    ]
    tampered_df = proofs_df.selectExpr(
        "* EXCEPT (earnings_hex)",
        "IF(claim_index = 3, '0xff', earnings_hex) AS earnings_hex",
    )
    assert [
        row.claim_index for row in claims.find_invalid_proofs(tampered_df).collect()
    ] == [3]


def test_claim_indices_are_contiguous_across_shards(spark, tmp_path, hot_groups):
    payouts_df = create_payouts_df(spark, 60)
    rows = sorted(publishing.export_claims(payouts_df, str(tmp_path)).collect())
    expected = collect_dict(
        payouts_df, "address", "(earnings, earnings_hex, reasons != 'user')"
    )
    assert [row.claim_index for row in rows] == list(range(60))
    for row in rows:
        assert (row.earnings, row.earnings_hex, row.is_lp) == expected[row.address]
        assert (row.shard, row.is_user, row.is_collectible) == (
            row.address[2],
            True,
            row.is_lp,
        )


def test_modified_shard_fails_verification(spark, tmp_path):
    claim = publishing.export_claims(create_payouts_df(spark, 5), str(tmp_path)).first()
    (tmp_path / "claims" / f"shard={claim.shard}" / "extra.json").write_text(
        json.dumps(claim.asDict())
    )
    with pytest.raises(publishing.VerificationError, match=f"'{claim.shard}'"):
        publishing.read_claims(spark, str(tmp_path))
