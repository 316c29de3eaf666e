"""Streaming jobs that track the exchange's pools from event logs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.amounts import AMOUNT_TYPE, UNITS_PER_COIN
from tallyhouse.functions.sql import exprs
from tallyhouse.functions.times import utc_hour
from tallyhouse.operators import ledger, pools
from tallyhouse.operators.decode import LOG_POSITION_COLUMNS
from tallyhouse.operators.linking import pool_kind_expr
from tallyhouse.operators.scan import previous, with_running_aggregates
from tallyhouse.plans.distribution import Distribution
from tallyhouse.sources.schemas import CHAIN_ORDER
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.versioned import BLOCKS_PER_RANGE
from tallyhouse.streaming.job import (
    CHAIN_POSITION_SCHEMA,
    JobFolder,
    StreamJob,
    net_entries,
    build_changelog,
)

_BLOCK_RANGE_START = f"block_number - pmod(block_number, {BLOCKS_PER_RANGE})"


class PoolRegistry(StreamJob):
    """Tracks each pool's first creation event in chain order, regardless of arrival order."""

    def __init__(self, folder: JobFolder, plan: Distribution) -> None:
        super().__init__(folder, plan)
        creation_ddl = f"pool STRING, {CHAIN_POSITION_SCHEMA}, pool_version INT, token0 STRING, token1 STRING"
        self.registry = folder.table(
            "registry", creation_ddl, combine=pools.first_announcements
        )

    def select(self, logs_df: DataFrame) -> DataFrame:
        return pools.extract_pool_creations(
            logs_df, self.raw.layouts, self.raw.deployment
        )

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        self.registry.commit(batch_id, batch_df)

    def result(self) -> DataFrame:
        """Return each pool with its version, tokens, and creation block and timestamp."""
        return self.registry.read().selectExpr(
            "pool",
            "pool_version",
            "token0",
            "token1",
            "block_number AS created_block",
            "block_timestamp AS created",
        )


class LatestReserves(StreamJob):
    """Tracks each v2 pool's latest reserve snapshot in chain order.

    A snapshot can arrive before its pool's creation event, so the latest snapshot is stored for
    every emitter. Results are filtered on read using a pool registry built from the same stream.
    """

    def __init__(self, folder: JobFolder, plan: Distribution) -> None:
        super().__init__(folder, plan)
        self._pools = PoolRegistry(folder, plan)
        snapshot_ddl = (
            f"{CHAIN_POSITION_SCHEMA}, pool STRING, reserve0 STRING, reserve1 STRING"
        )
        self.reserves = folder.table(
            "reserves", snapshot_ddl, combine=self._last_snapshots
        )

    def select(self, logs_df: DataFrame) -> DataFrame:
        return self._pools.select(logs_df).unionByName(
            pools.extract_sync_logs(logs_df, self.raw.layouts), allowMissingColumns=True
        )

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        self._pools.apply(batch_id, batch_df.filter("pool_version IS NOT NULL"))
        self.reserves.commit(batch_id, batch_df.filter("pool_version IS NULL"))

    def result(self) -> DataFrame:
        """Return the latest snapshot for each registered v2 pool."""
        v2_pools_df = pools.v2_pools(self._pools.registry.read())
        return pools.v2_syncs(
            self.reserves.read(), v2_pools_df, self.history.hub_token
        ).selectExpr(
            "pool", *LOG_POSITION_COLUMNS, "reserve0", "reserve1", "hub_reserve"
        )

    @staticmethod
    def _last_snapshots(snapshots_df: DataFrame) -> DataFrame:
        latest_expr = f"max(struct({', '.join(LOG_POSITION_COLUMNS)}, reserve0, reserve1)) AS last"
        return (
            snapshots_df.groupBy("pool")
            .agg(*exprs(latest_expr))
            .selectExpr("pool", "last.*")
        )


class HourlyFlows(StreamJob):
    """Aggregates trade count, trade volume and net coin flow per v1 pool and hour of block time."""

    def __init__(self, folder: JobFolder, plan: Distribution) -> None:
        super().__init__(folder, plan)
        self.flows = folder.table(
            "flows",
            f"{CHAIN_POSITION_SCHEMA}, pool STRING, event STRING, hub_delta {AMOUNT_TYPE}",
            "block_timestamp",
        )
        totals_ddl = f"trades BIGINT, volume {AMOUNT_TYPE}, net_flow {AMOUNT_TYPE}"
        self.hours = folder.table(
            "hours",
            f"pool STRING, hour_start TIMESTAMP, {totals_ddl}",
            "hour_start",
            self._add_up,
        )

    def select(self, logs_df: DataFrame) -> DataFrame:
        return pools.extract_trade_logs(logs_df, self.raw.layouts)

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        flows_df = ledger.coin_flows(pools.v1_trades(batch_df, self.history.v1_pools))
        inserted_df = self.flows.insert_new(batch_id, flows_df, CHAIN_ORDER)
        is_purchase = "event IN ('TokenPurchase', 'EthPurchase')"
        deltas_df = inserted_df.selectExpr(
            "pool",
            f"{utc_hour()} AS hour_start",
            f"IF({is_purchase}, 1L, 0L) AS trades",
            f"IF({is_purchase}, abs(hub_delta), 0) AS volume",
            "hub_delta AS net_flow",
        )
        self.hours.commit(batch_id, deltas_df)

    def result(self) -> DataFrame:
        """Return one row per pool and hour with at least one flow."""
        return self.hours.read()

    @staticmethod
    def _add_up(df: DataFrame) -> DataFrame:
        return df.groupBy("pool", "hour_start").agg(
            *exprs(
                "sum(trades) AS trades",
                "sum(volume) AS volume",
                "sum(net_flow) AS net_flow",
            )
        )


class LiquidityDrains(StreamJob):
    """Records an alert when a hub pool with at least one coin loses over half its hub reserve between snapshots.

    A late snapshot changes the baseline for the next one, and adjacent snapshots can be arbitrarily
    far apart in time. `edges` stores each pool's first and last snapshot per block range. These boundary
    snapshots replace a full read of the ranges in which a batch has no rows for that pool.
    """

    def __init__(self, folder: JobFolder, plan: Distribution) -> None:
        super().__init__(folder, plan)
        self._hub_pools = self.history.v2_pools.filter(
            f"{pool_kind_expr(self.history.hub_token)} = 'hub'"
        )
        snapshot_ddl = (
            f"{CHAIN_POSITION_SCHEMA}, pool STRING, hub_reserve {AMOUNT_TYPE}"
        )
        self.snapshots = folder.table("snapshots", snapshot_ddl, "block_timestamp")
        self.edges = folder.table(
            "edges", snapshot_ddl, combine=self._first_and_last, key="pool"
        )
        alert_ddl = f"{CHAIN_POSITION_SCHEMA}, pool STRING, previous_reserve {AMOUNT_TYPE}, hub_reserve {AMOUNT_TYPE}, entered BIGINT"
        self.alerts = folder.table("alerts", alert_ddl, combine=net_entries)

    def select(self, logs_df: DataFrame) -> DataFrame:
        return pools.extract_sync_logs(logs_df, self.raw.layouts)

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        syncs_df = pools.v2_syncs(
            batch_df, self._hub_pools, self.history.hub_token
        ).filter("hub_reserve IS NOT NULL")
        inserted_df = self.snapshots.insert_new(batch_id, syncs_df, CHAIN_ORDER)
        self.edges.commit(batch_id, inserted_df)
        affected_df = materialize(self._steps_around(inserted_df))
        drains_df = affected_df.filter(
            f"previous_reserve >= {UNITS_PER_COIN} AND previous_reserve > 2 * hub_reserve"
        )
        self.alerts.commit(
            batch_id,
            build_changelog(
                self.alerts.read(affected_df.select(*CHAIN_ORDER)), drains_df
            ),
        )

    def result(self) -> DataFrame:
        """Return the alerts that have not been retracted."""
        return self.alerts.read().drop("entered")

    def _with_stretch(self, snapshots_df: DataFrame) -> DataFrame:
        """Add each row's block range as `stretch`. Ranges split at period boundaries so they never span partitions."""
        period_expr = self.folder.period("block_timestamp")
        return snapshots_df.selectExpr(
            "*",
            f"struct({period_expr} AS period, {_BLOCK_RANGE_START} AS start) AS stretch",
        )

    def _first_and_last(self, snapshots_df: DataFrame) -> DataFrame:
        snapshot_expr = f"struct({', '.join(LOG_POSITION_COLUMNS)}, hub_reserve)"
        return (
            self._with_stretch(snapshots_df)
            .groupBy("pool", "stretch")
            .agg(
                *exprs(
                    f"array_distinct(array(min({snapshot_expr}), max({snapshot_expr}))) AS edges"
                )
            )
            .selectExpr("pool", "inline(edges)")
        )

    def _steps_around(self, inserted_df: DataFrame) -> DataFrame:
        """Return the inserted snapshots and any that may directly follow them, each with its `previous_reserve`."""
        ranges_df = materialize(
            self._with_stretch(inserted_df).select("pool", "stretch").distinct()
        )
        bounds_expr = f"explode(array({_BLOCK_RANGE_START}, {_BLOCK_RANGE_START} + {BLOCKS_PER_RANGE - 1})) AS block_number"
        candidates_df = self._with_stretch(
            self.snapshots.read_around(
                inserted_df.selectExpr("block_timestamp", bounds_expr)
            )
        )
        boundaries_df = self._with_stretch(self.edges.read(ranges_df.select("pool")))
        in_range_df = candidates_df.join(
            ranges_df, ranges_df.columns, "left_semi"
        ).selectExpr("*", "true AS is_complete")
        out_of_range_df = boundaries_df.join(
            ranges_df, ranges_df.columns, "left_anti"
        ).selectExpr("*", "false AS is_complete")
        snapshots_df = in_range_df.unionByName(out_of_range_df)
        previous_snapshot = previous("struct(stretch, hub_reserve)")
        return (
            with_running_aggregates(
                snapshots_df,
                ["pool"],
                CHAIN_ORDER,
                like=snapshots_df,
                earlier=previous_snapshot,
            )
            .filter("is_complete OR earlier.stretch != stretch")
            .selectExpr(
                *LOG_POSITION_COLUMNS,
                "pool",
                "earlier.hub_reserve AS previous_reserve",
                "hub_reserve",
            )
        )
