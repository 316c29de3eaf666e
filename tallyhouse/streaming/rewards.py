"""Streaming jobs that track stakes and liquidity rewards from logs and transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.amounts import strip_leading_zeros
from tallyhouse.functions.sql import exprs, is_in
from tallyhouse.functions.times import is_before
from tallyhouse.functions.words import word_to_address, word_to_text
from tallyhouse.operators import ledger, pools, staking
from tallyhouse.operators.decode import LOG_POSITION_COLUMNS, SIGNATURE, decode_events
from tallyhouse.operators.transfers import IS_VALID_TRANSFER
from tallyhouse.plans.distribution import Distribution
from tallyhouse.plans.incremental import RewardStore
from tallyhouse.sources.schemas import EVENT_LOGS, TOKEN_TRANSFERS
from tallyhouse.sources.scratch import materialize
from tallyhouse.streaming.job import CHAIN_POSITION_SCHEMA, JobFolder, StreamJob

_TRANSFER_JOIN_KEYS = ["transaction_hash", "from_address", "to_address", "value"]


class StakeMatches(StreamJob):
    """Matches each stake event to the first transfer with the same transaction, sender, recipient and amount.

    A transaction belongs to a single block, so each side of the join can look up the other by
    block number, no matter how late either arrives.
    """

    inboxes = ("event_logs", "token_transfers")

    def __init__(self, folder: JobFolder, plan: Distribution) -> None:
        super().__init__(folder, plan)
        transfer_ddl = ", ".join(
            [
                CHAIN_POSITION_SCHEMA,
                *(f"{column} STRING" for column in _TRANSFER_JOIN_KEYS),
            ]
        )
        self.transfers = folder.table(
            "transfers", f"{transfer_ddl}, token_address STRING", "block_timestamp"
        )
        match_ddl = "backing STRUCT<transfer_log_index BIGINT, token_address STRING>"
        self.events = folder.table(
            "events",
            f"{transfer_ddl}, emitter STRING, event STRING, {match_ddl}",
            "block_timestamp",
            self._first_backings,
        )

    def select(self, logs_df: DataFrame, transfers_df: DataFrame) -> DataFrame:
        staker_expr = word_to_address("staker")
        inputs_by_event = dict.fromkeys(staking.PLAIN_EVENTS, staking.STAKE_INPUTS)
        events_df = decode_events(
            logs_df, self.raw.layouts, inputs_by_event
        ).selectExpr(
            *LOG_POSITION_COLUMNS,
            "transaction_hash",
            f"IF(event = 'Staked', {staker_expr}, emitter) AS from_address",
            f"IF(event = 'Staked', emitter, {staker_expr}) AS to_address",
            f"{word_to_text('amount')} AS value",
            "emitter",
            "event",
        )
        valid_transfers_df = transfers_df.filter(IS_VALID_TRANSFER).selectExpr(
            "* EXCEPT (value)", f"{strip_leading_zeros('value')} AS value"
        )
        return events_df.unionByName(valid_transfers_df, allowMissingColumns=True)

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df)
        transfers_df = batch_df.filter("event IS NULL")
        self.transfers.commit(batch_id, transfers_df)
        columns = (*LOG_POSITION_COLUMNS, *_TRANSFER_JOIN_KEYS, "emitter", "event")
        affected_df = self.events.read_around(transfers_df).join(
            transfers_df, _TRANSFER_JOIN_KEYS, "left_semi"
        )
        events_df = materialize(
            affected_df.select(*columns).union(
                batch_df.filter("event IS NOT NULL").select(*columns)
            )
        )
        matches_df = (
            self.transfers.read_around(events_df)
            .join(events_df, _TRANSFER_JOIN_KEYS, "left_semi")
            .groupBy(_TRANSFER_JOIN_KEYS)
            .agg(
                *exprs(
                    "min(struct(log_index AS transfer_log_index, token_address)) AS backing"
                )
            )
        )
        self.events.commit(
            batch_id, events_df.join(matches_df, _TRANSFER_JOIN_KEYS, "left")
        )

    def result(self) -> DataFrame:
        """Return all stake events, with null transfer columns for unmatched events."""
        return self.events.read().selectExpr(
            "block_number",
            "log_index",
            "emitter",
            "event",
            "backing.token_address",
            "backing.transfer_log_index",
        )

    @staticmethod
    def _first_backings(events_df: DataFrame) -> DataFrame:
        return events_df.groupBy(*events_df.drop("backing").columns).agg(
            *exprs("min(backing) AS backing")
        )


class LiveRewards(StreamJob):
    """Tracks each position's accrued reward through the latest block.

    Logs and transfers must arrive together in complete, consecutive block ranges. Each range must
    appear atomically, for example by renaming its folder into the inbox. `plan` provides the inputs
    that must stay fixed: the terms, pools, overflowing pools and pool links.
    """

    inboxes = ("block_ranges",)

    def __init__(self, folder: JobFolder, plan: Distribution) -> None:
        super().__init__(folder, plan)
        self.book = RewardStore(
            folder.spark,
            folder.path,
            plan.standalone_links,
            plan.history.hub_token,
            plan.terms.price_floor_coins,
        )

    def select(self, blocks_df: DataFrame) -> DataFrame:
        before_cutoff_df = blocks_df.filter(is_before(self.plan.terms.cutoff))
        pool_events = pools.SYNC_EVENTS | pools.TRADE_EVENTS
        signatures = [
            layout.signature
            for layout in self.raw.layouts
            if layout.event_name in pool_events
        ]
        logs_df = before_cutoff_df.select(*EVENT_LOGS.schema.names).filter(
            is_in(SIGNATURE, signatures)
        )
        share_tokens_df = self.history.all_pools.selectExpr("pool AS token_address")
        transfers_df = before_cutoff_df.select(*TOKEN_TRANSFERS.schema.names).join(
            share_tokens_df, "token_address", "left_semi"
        )
        return logs_df.unionByName(transfers_df, allowMissingColumns=True)

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        # Materialize once, or Spark recomputes all rows and columns of the batch for each consumer.
        batch_df = materialize(batch_df)
        # Each row has nulls in the other source table's columns, so each decoder skips the other table's rows.
        history, raw = self.history, self.raw
        flows_df = ledger.coin_flows(
            pools.v1_trades(
                pools.extract_trade_logs(batch_df, raw.layouts), history.v1_pools
            )
        )
        share_legs_df = ledger.share_legs(
            batch_df, history.all_pools, raw.deployment.trimmed_pools
        )
        self.book.extend(
            batch_id,
            ledger.pool_ledger(
                flows_df,
                self._sync_deltas(batch_df),
                share_legs_df,
                self.plan.terms.cutoff,
            ),
        )

    def result(self) -> DataFrame:
        """Return each position's accrued reward and current shares."""
        return self.book.rewards()

    def _sync_deltas(self, batch_df: DataFrame) -> DataFrame:
        """Compute the batch's reserve deltas, using the reward store's reserves as each pool's previous snapshot."""
        history = self.history
        syncs_df = pools.v2_syncs(
            pools.extract_sync_logs(batch_df, history.raw.layouts),
            history.v2_pools,
            history.hub_token,
        )
        snapshots_df = materialize(
            ledger.exact_syncs(syncs_df, history.overflowing_pools)
        )
        previous_reserves_df = self.book.pools.read().selectExpr(
            "* EXCEPT (share_index)", "0L AS log_index"
        )
        combined_df = snapshots_df.unionByName(
            previous_reserves_df, allowMissingColumns=True
        )
        return ledger.sync_deltas(combined_df).filter("block_number IS NOT NULL")
