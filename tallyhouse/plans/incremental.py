"""Accrue liquidity rewards incrementally, without reprocessing the ledger history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions import wide
from tallyhouse.functions.amounts import AMOUNT_TYPE, ZERO_AMOUNT
from tallyhouse.functions.sql import exprs
from tallyhouse.functions.words import is_zero_address
from tallyhouse.operators import accrual, valuation
from tallyhouse.operators.ledger import (
    POSITION_KEY,
    to_ledger_schema,
    max_ledger_timestamp,
)
from tallyhouse.sources.scratch import materialize, short_lived_tables
from tallyhouse.sources.versioned import VersionedTable
from tallyhouse.terms import Terms

# Maps each stored pool total to the ledger column that it sums.
_POOL_TOTALS = {
    "share_supply": "supply_delta",
    "reserve0": "reserve0_delta",
    "reserve1": "reserve1_delta",
    "hub_reserve": "hub_delta",
}


class OutOfOrderError(ValueError):
    """Raised when a batch overlaps a period whose rewards have already been allocated."""


class RewardStore:
    """Stores cumulative pool totals and position rewards in `path`.

    Each batch starts from opening balances: the stored totals become ledger rows at the previous
    high-water mark, and the standard accrual runs over those and the new rows. A position is
    rewritten only when it has share transfers. In between, its reward is derived from its pool's
    `share_index` (cumulative reward per share), so a batch writes one row per pool and per changed position.
    `links` gives the linking token of each secondary pool and must be the same for all batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        links: DataFrame,
        hub_token: str,
        floor_coins: int = Terms.price_floor_coins,
    ) -> None:
        total_fields = ", ".join(f"{name} {AMOUNT_TYPE}" for name in _POOL_TOTALS)
        checkpoint_fields = "block_timestamp TIMESTAMP, share_index ARRAY<DOUBLE>"
        self.pools = VersionedTable(
            spark,
            f"{path}/pools",
            f"pool STRING, token0 STRING, token1 STRING, {total_fields}, {checkpoint_fields}",
        )
        position_schema = f"pool STRING, address STRING, reward DOUBLE, final_shares {AMOUNT_TYPE}, {checkpoint_fields}"
        self.positions = VersionedTable(
            spark,
            f"{path}/positions",
            position_schema,
            combine=_get_latest_settlements,
            key="address",
        )
        self._links = links
        self._hub_token = hub_token
        self._floor_coins = floor_coins

    def extend(self, batch_id: str, ledger_rows: DataFrame) -> None:
        """Accrue rewards for pool ledger rows, which must all be later than the stored high-water mark.

        Already applied batches are skipped. Pools are committed last, so retrying an interrupted
        batch reads the previous pool totals.
        """
        if not self.pools.has_applied(batch_id):
            with short_lived_tables(ledger_rows.sparkSession):
                self._book(batch_id, ledger_rows)

    def rewards(self, as_of: str | None = None) -> DataFrame:
        """Return each position's reward and final_shares as of the given batch, or the latest complete batch."""
        batch_id = as_of or self.pools.latest_batch
        return _accrue_pending_rewards(
            self.positions.read(as_of=batch_id), self.pools.read(as_of=batch_id)
        ).drop("block_timestamp")

    def _book(self, batch_id: str, ledger_rows: DataFrame) -> None:
        ledger = materialize(
            to_ledger_schema(ledger_rows).union(self._pools_brought_forward())
        )
        if ledger.selectExpr(
            "min(IF(event != 'Opening', block_timestamp, NULL)) <= max(IF(event = 'Opening', block_timestamp, NULL))"
        ).first()[0]:
            raise OutOfOrderError(
                f"batch {batch_id} has rows at or before the stored horizon"
            )
        balances = valuation.block_balances(ledger, self._links, self._hub_token)
        block_states = materialize(valuation.block_states(balances, self._floor_coins))
        share_indexes = materialize(accrual.compute_share_indexes(block_states))
        pools = materialize(self._pools_after(ledger, share_indexes))
        settled_positions = self._settled(
            ledger.filter("event = 'Transfer'"), block_states, share_indexes
        )
        self.positions.commit(batch_id, settled_positions.join(pools, "pool"))
        self.pools.commit(batch_id, pools, overwrite=True)

    def _pools_brought_forward(self) -> DataFrame:
        deltas = {delta: total for total, delta in _POOL_TOTALS.items()}
        return to_ledger_schema(
            self.pools.read(), event="'Opening'", log_index="0L", **deltas
        )

    def _pools_after(self, ledger: DataFrame, share_indexes: DataFrame) -> DataFrame:
        totals = ledger.groupBy("pool", "token0", "token1").agg(
            *exprs(
                *(f"sum({delta}) AS {total}" for total, delta in _POOL_TOTALS.items())
            )
        )
        cumulative_indexes = (
            share_indexes.selectExpr(
                "pool",
                f"{wide.split('share_yield', accrual.INDEX_LOWEST_BIT)} AS share_index",
            )
            .union(self.pools.read().select("pool", "share_index"))
            .groupBy("pool")
            .agg(*exprs(f"{wide.total('share_index')} AS share_index"))
        )
        return totals.join(cumulative_indexes, "pool").withColumn(
            "block_timestamp", max_ledger_timestamp(ledger)
        )

    def _settled(
        self,
        share_transfers: DataFrame,
        block_states: DataFrame,
        share_indexes: DataFrame,
    ) -> DataFrame:
        """Return cumulative rewards and shares at the new high-water mark for positions in `share_transfers`."""
        changed_positions = materialize(
            share_transfers.groupBy(*POSITION_KEY).agg(
                *exprs("sum(share_delta) AS moved")
            )
        )
        stored_positions = materialize(
            _accrue_pending_rewards(
                self.positions.read(changed_positions.select(*POSITION_KEY)),
                self.pools.read(),
            )
        )
        nonzero_positions = stored_positions.filter("final_shares != 0")
        opening_rows = to_ledger_schema(
            nonzero_positions,
            event="'Opening'",
            log_index="0L",
            leg="1",
            share_delta="final_shares",
        )
        # The zero address is a party to every mint and burn. It earns no rewards, so its transfers need no sorting.
        zero_address_filter = is_zero_address("address")
        credits = accrual.position_credits(
            share_transfers.union(opening_rows).filter(f"NOT {zero_address_filter}"),
            block_states,
            share_indexes,
        )
        return (
            accrual.position_rewards(credits)
            .union(
                changed_positions.filter(zero_address_filter).selectExpr(
                    *POSITION_KEY, "0D", "moved"
                )
            )
            .union(
                stored_positions.selectExpr(
                    *POSITION_KEY,
                    "reward",
                    f"IF({zero_address_filter}, final_shares, {ZERO_AMOUNT})",
                )
            )
            .groupBy(*POSITION_KEY)
            .agg(*exprs("sum(reward) AS reward", "sum(final_shares) AS final_shares"))
        )


def _get_latest_settlements(positions: DataFrame) -> DataFrame:
    latest_expr = (
        "max(struct(block_timestamp, reward, final_shares, share_index)) AS last"
    )
    return (
        positions.groupBy(*POSITION_KEY)
        .agg(*exprs(latest_expr))
        .selectExpr(*POSITION_KEY, "last.*")
    )


def _accrue_pending_rewards(positions: DataFrame, pools: DataFrame) -> DataFrame:
    """Add the rewards accrued between each position's last settlement and its pool's block_timestamp."""
    pending_reward = f"CAST(final_shares AS DOUBLE) * {wide.subtract_to_double('share_index', 'settled_index')}"
    return (
        positions.selectExpr(
            *POSITION_KEY, "reward", "final_shares", "share_index AS settled_index"
        )
        .join(pools, "pool")
        .selectExpr(
            *POSITION_KEY,
            f"reward + IF({is_zero_address('address')}, 0D, {pending_reward}) AS reward",
            "final_shares",
            "block_timestamp",
        )
    )
