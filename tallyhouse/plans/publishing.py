"""Publish a payout list as claim files or Merkle proofs, and verify the written output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import claims
from tallyhouse.sources.stages import StageStore

CLAIM_SCHEMA = """address STRING, claim_index BIGINT, shard STRING, earnings DOUBLE, earnings_hex STRING,
    is_user BOOLEAN, is_lp BOOLEAN, is_collectible BOOLEAN"""
MANIFEST_SCHEMA = "shard STRING, claims BIGINT, total_units STRING"


class VerificationError(RuntimeError):
    """Raised when published output fails an integrity check."""


def export_claims(payouts: DataFrame, output_path: str) -> DataFrame:
    """Write `claims` and a `manifest` as JSON Lines, and return the verified claims.

    Claims are partitioned by the first hex digit of the address.
    """
    flag_exprs = (
        f"array_contains(split(reasons, ','), '{reason}') AS is_{reason}"
        for reason in ("user", "lp", "collectible")
    )
    indexed_claims = claims.build_indexed_claims(payouts).selectExpr(
        "address",
        "claim_index",
        "substr(address, 3, 1) AS shard",
        "earnings",
        "earnings_hex",
        *flag_exprs,
    )
    indexed_claims.write.partitionBy("shard").json(f"{output_path}/claims")
    claims.aggregate_claims(indexed_claims, "shard").write.json(
        f"{output_path}/manifest"
    )
    return read_claims(payouts.sparkSession, output_path).selectExpr(
        *indexed_claims.columns
    )


def read_claims(spark: SparkSession, path: str) -> DataFrame:
    """Read exported claims, verifying each shard's row count and exact total against the manifest."""
    exported_claims = spark.read.json(f"{path}/claims", CLAIM_SCHEMA, mode="FAILFAST")
    manifest = spark.read.json(f"{path}/manifest", MANIFEST_SCHEMA, mode="FAILFAST")
    if mismatches := set(manifest.collect()) ^ set(
        claims.aggregate_claims(exported_claims, "shard").collect()
    ):
        raise VerificationError(
            f"shards differ from the manifest: {sorted({row.shard for row in mismatches})}"
        )
    return exported_claims


def publish_proofs(payouts: DataFrame, output_path: str) -> DataFrame:
    """Write `claim_proofs`, then write `claim_root` with the exact total only if every stored proof is valid."""
    store = StageStore(payouts.sparkSession, output_path)
    claim_proofs = store.write(
        "claim_proofs",
        claims.with_merkle_proofs(claims.build_indexed_claims(payouts).drop("reasons")),
    )
    if invalid_count := claims.find_invalid_proofs(claim_proofs).count():
        raise VerificationError(f"{invalid_count} proofs do not lead to the root")
    store.write("claim_root", claims.aggregate_claims(claim_proofs, "root"))
    return claim_proofs
