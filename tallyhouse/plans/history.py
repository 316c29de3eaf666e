"""Tables that cover an exchange's full history and are independent of distribution terms."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.concurrency import get_concurrently, once
from tallyhouse.operators import decode, ledger, pools, staking, users, valuation
from tallyhouse.operators.skew import prepare_lookup
from tallyhouse.plans.plan import Plan, shared_stage, stage
from tallyhouse.sources.raw import LedgerSource, RawLedger
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.stages import StageStore
from tallyhouse.terms import Terms


class HistoryPlan(Plan):
    """Builds the history tables from the raw ledger in `source`. See the operators for table details.

    With `one_pass`, snapshots, trades and stakes are decoded in a single scan into a narrow scratch table.
    This is cheaper whenever at least two of them are needed, since the raw logs are the largest input.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: LedgerSource,
        store: StageStore | None = None,
        stored_stages: Collection[str] = (),
        one_pass: bool = False,
    ) -> None:
        super().__init__(store, stored_stages)
        self.raw = RawLedger(spark, source)
        self._one_pass = one_pass

    def events(self, event_specs: Mapping[str, Mapping[str, str]]) -> DataFrame:
        """Return the decoded sync, trade or stake events listed in `event_specs`, from any emitter."""
        if self._one_pass:
            return decode.select_events(self._decoded_logs, event_specs)
        return decode.decode_events(self.raw.logs, self.raw.layouts, event_specs)

    @once
    def _decoded_logs(self) -> DataFrame:
        event_specs = pools.SYNC_EVENTS | pools.TRADE_EVENTS | staking.STAKE_EVENTS
        logs, layouts = get_concurrently(self.raw.spark, self.raw, "logs", "layouts")
        return materialize(decode.decode_events(logs, layouts, event_specs))

    @once
    def _trade_logs(self) -> DataFrame:
        return self.events(pools.TRADE_EVENTS).withColumnRenamed("emitter", "pool")

    @property
    def hub_token(self) -> str:
        return self.raw.deployment.hub_token

    @once
    def registry(self) -> DataFrame:
        logs, layouts, deployment = get_concurrently(
            self.raw.spark, self.raw, "logs", "layouts", "deployment"
        )
        return materialize(
            pools.first_announcements(
                pools.extract_pool_creations(logs, layouts, deployment)
            )
        )

    @stage
    def v1_pools(self) -> DataFrame:
        return pools.v1_pools(self.registry)

    @stage
    def v2_pools(self) -> DataFrame:
        return pools.v2_pools(self.registry)

    @once
    def all_pools(self) -> DataFrame:
        return pools.all_pools(self.v1_pools, self.v2_pools)

    @once
    def listed_tokens(self) -> DataFrame:
        return pools.listed_tokens(self.v1_pools, self.v2_pools)

    @stage
    def protocol_contracts(self) -> DataFrame:
        return pools.protocol_contracts(self.all_pools, self.raw.deployment)

    def approaches(self, cutoff: datetime | None = None) -> DataFrame:
        """Return protocol interactions, before `cutoff` if given, including those by the exchange's own contracts."""
        traces = self.raw.traces_before(cutoff) if cutoff else self.raw.traces
        transfers = self.raw.transfers_before(cutoff) if cutoff else self.raw.transfers
        return users.approaches(
            traces, transfers, self.protocol_contracts, self.listed_tokens
        )

    @stage
    def v1_trades(self) -> DataFrame:
        return pools.v1_trades(self._trade_logs, self.v1_pools)

    @shared_stage
    def v2_syncs(self) -> DataFrame:
        return pools.v2_syncs(
            pools.to_reserve_snapshots(self.events(pools.SYNC_EVENTS)),
            self.v2_pools,
            self.hub_token,
        )

    @once
    def overflowing_pools(self) -> DataFrame:
        return prepare_lookup(ledger.overflowing_pools(self.v2_syncs))

    @once
    def exact_syncs(self) -> DataFrame:
        return ledger.exact_syncs(self.v2_syncs, self.overflowing_pools)

    @once
    def sync_deltas(self) -> DataFrame:
        return ledger.sync_deltas(self.exact_syncs)

    @once
    def coin_flows(self) -> DataFrame:
        is_stored = "v1_trades" in self.stored_stages
        return ledger.coin_flows(
            self.v1_trades
            if is_stored
            else pools.select_v1_coin_trades(self._trade_logs, self.v1_pools)
        )

    @once
    def share_legs(self) -> DataFrame:
        return ledger.share_legs(
            self.raw.transfers, self.all_pools, self.raw.deployment.trimmed_pools
        )

    def token_prices(self, floor_coins: int = Terms.price_floor_coins) -> DataFrame:
        return valuation.token_prices(self.sync_deltas, self.hub_token, floor_coins)
