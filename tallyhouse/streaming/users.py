"""Streaming jobs that track users and collectible holders from call traces and transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.amounts import AMOUNT_TYPE
from tallyhouse.functions.sql import exprs, quote
from tallyhouse.functions.times import HOUR, is_before, seconds_between
from tallyhouse.operators import collectibles, users
from tallyhouse.plans.distribution import Distribution
from tallyhouse.sources.schemas import CHAIN_ORDER
from tallyhouse.sources.scratch import materialize
from tallyhouse.streaming.job import (
    CHAIN_POSITION_SCHEMA,
    JobFolder,
    StreamJob,
    net_entries,
    build_changelog,
)


class CollectibleUsers(StreamJob):
    """Tracks holders and redeemers of the collectible token, retracting addresses that are no longer eligible."""

    inboxes = ("token_transfers",)

    def __init__(self, folder: JobFolder, plan: Distribution) -> None:
        super().__init__(folder, plan)
        self.moves = folder.table(
            "moves",
            f"{CHAIN_POSITION_SCHEMA}, from_address STRING, to_address STRING, amount {AMOUNT_TYPE}",
            "block_timestamp",
        )
        account_ddl = f"address STRING, net_amount {AMOUNT_TYPE}, burnt {AMOUNT_TYPE}"
        self.accounts = folder.table(
            "accounts", account_ddl, combine=self._add_up, key="address"
        )
        eligibility_ddl = f"address STRING, net_amount {AMOUNT_TYPE}, is_holder BOOLEAN, is_redeemer BOOLEAN"
        self.eligible = folder.table(
            "eligible",
            f"{eligibility_ddl}, entered BIGINT",
            combine=net_entries,
            key="address",
        )

    def select(self, transfers_df: DataFrame) -> DataFrame:
        return transfers_df.filter(
            f"token_address = {quote(self.raw.deployment.collectible_token)}"
        )

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        transfers_df = collectibles.get_collectible_transfers(
            batch_df, self.raw.deployment.collectible_token
        )
        inserted_df = self.moves.insert_new(batch_id, transfers_df, CHAIN_ORDER)
        deltas_df = materialize(collectibles.accounts(inserted_df))
        self.accounts.commit(batch_id, deltas_df)
        eligibility_df = (
            self.accounts.read(deltas_df.select("address"))
            .join(
                self.history.protocol_contracts.selectExpr(
                    "contract AS address", "contract"
                ),
                "address",
                "left",
            )
            .selectExpr(
                "address",
                "net_amount",
                f"{collectibles.HOLDS_A_TOKEN} AND contract IS NULL AS is_holder",
                f"{collectibles.HAS_REDEEMED} AS is_redeemer",
            )
        )
        existing_df = self.eligible.read(deltas_df.select("address"))
        self.eligible.commit(
            batch_id,
            build_changelog(
                existing_df, eligibility_df.filter("is_holder OR is_redeemer")
            ),
        )

    def result(self) -> DataFrame:
        """Return the currently eligible addresses."""
        return self.eligible.read().drop("entered")

    @staticmethod
    def _add_up(accounts_df: DataFrame) -> DataFrame:
        return accounts_df.groupBy("address").agg(
            *exprs("sum(net_amount) AS net_amount", "sum(burnt) AS burnt")
        )


class FirstContacts(StreamJob):
    """Tracks each user's earliest interaction across call traces and transfers.

    Taking the minimum makes the result independent of duplicates and arrival order.
    """

    inboxes = ("call_traces", "token_transfers")

    def __init__(self, folder: JobFolder, plan: Distribution) -> None:
        super().__init__(folder, plan)
        interaction_ddl = "address STRING, first_contact TIMESTAMP, first_kind STRING"
        self.users = folder.table("users", interaction_ddl, combine=self._earliest)

    def select(self, traces_df: DataFrame, transfers_df: DataFrame) -> DataFrame:
        interactions_df = users.approaches(
            traces_df,
            transfers_df,
            self.history.protocol_contracts,
            self.history.listed_tokens,
        )
        return interactions_df.selectExpr(
            "address", "block_timestamp AS first_contact", "kind AS first_kind"
        )

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        self.users.commit(
            batch_id,
            users.filter_external_addresses(
                self._earliest(batch_df), "address", self.history.protocol_contracts
            ),
        )

    def result(self) -> DataFrame:
        """Return each user's first interaction, flagged as eligible if it precedes the cutoff."""
        return self.users.read().selectExpr(
            "*", f"{is_before(self.plan.terms.cutoff, 'first_contact')} AS eligible"
        )

    @staticmethod
    def _earliest(interactions_df: DataFrame) -> DataFrame:
        # Within a block, 'call' sorts before 'transfer'.
        earliest_expr = "min(struct(first_contact, first_kind)) AS earliest"
        return (
            interactions_df.groupBy("address")
            .agg(*exprs(earliest_expr))
            .selectExpr("address", "earliest.*")
        )


class CallerSessions(StreamJob):
    """Sessionizes each account's direct calls to the exchange. A gap longer than `gap_seconds` ends a session."""

    inboxes = ("call_traces",)

    def __init__(
        self, folder: JobFolder, plan: Distribution, gap_seconds: int = HOUR
    ) -> None:
        super().__init__(folder, plan)
        self._gap = gap_seconds
        call_ddl = "trace_id STRING, block_number BIGINT, block_timestamp TIMESTAMP, address STRING, failed BOOLEAN"
        self.calls = folder.table("calls", call_ddl, "block_timestamp")
        self.sessions = folder.table(
            "sessions",
            "address STRING, session_start TIMESTAMP, session_end TIMESTAMP, calls BIGINT, failed_calls BIGINT",
            combine=self._join_up,
        )

    def select(self, traces_df: DataFrame) -> DataFrame:
        direct_calls_df = traces_df.filter(
            "trace_address IS NULL AND from_address IS NOT NULL"
        )
        return users.filter_exchange_calls(
            direct_calls_df, self.history.protocol_contracts
        ).selectExpr(
            "trace_id",
            "block_number",
            "block_timestamp",
            "from_address AS address",
            "status <=> 0 AS failed",
        )

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        inserted_df = self.calls.insert_new(batch_id, batch_df, ["trace_id"])
        # Calls in the same gap-sized tumbling window always share a session. Pre-aggregating them
        # bounds the row count by the time span, even for the most active account.
        window_expr = f"floor(unix_seconds(block_timestamp) / {self._gap}) AS stretch"
        partial_sessions_df = inserted_df.groupBy(*exprs("address", window_expr)).agg(
            *exprs(
                "min(block_timestamp) AS session_start",
                "max(block_timestamp) AS session_end",
                "count(*) AS calls",
                "count_if(failed) AS failed_calls",
            )
        )
        self.sessions.commit(batch_id, partial_sessions_df)

    def result(self) -> DataFrame:
        """Return one row per address and session, including sessions that may still be open."""
        return self.sessions.read()

    def _join_up(self, partial_sessions_df: DataFrame) -> DataFrame:
        window_spec = "PARTITION BY address ORDER BY session_start, session_end"
        previous_end_expr = f"max(session_end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        return (
            partial_sessions_df.selectExpr(
                "*",
                f"{seconds_between(previous_end_expr, 'session_start')} > {self._gap} AS after_pause",
            )
            .selectExpr("*", f"count_if(after_pause) OVER ({window_spec}) AS session")
            .groupBy("address", "session")
            .agg(
                *exprs(
                    "min(session_start) AS session_start",
                    "max(session_end) AS session_end",
                    "sum(calls) AS calls",
                    "sum(failed_calls) AS failed_calls",
                )
            )
        )
