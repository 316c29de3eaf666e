"""The tables of one distribution, from the pool ledger to the audited payout list."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.concurrency import get_concurrently, once
from tallyhouse.functions.times import is_before
from tallyhouse.operators import (
    accrual,
    audit,
    collectibles,
    ledger,
    linking,
    payouts,
    staking,
    users,
    valuation,
)
from tallyhouse.plans.history import HistoryPlan
from tallyhouse.plans.plan import Plan, shared_stage, stage
from tallyhouse.sources.raw import LedgerSource
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.settings import Deployment
from tallyhouse.terms import Terms


class Distribution(Plan):
    """Builds a distribution from an exchange's history and the given terms. See the operators for table details.

    `expected_counts` maps audit test cases to their expected group sizes.
    """

    def __init__(
        self,
        history: HistoryPlan,
        terms: Terms | None = None,
        expected_counts: Mapping[str, int] | None = None,
    ) -> None:
        super().__init__(history.store, history.stored_stages)
        self.history = history
        self.raw = history.raw
        self.terms = terms or Terms()
        self.expected_counts = expected_counts

    @classmethod
    def open(
        cls, spark: SparkSession, source: LedgerSource, terms: Terms | None = None
    ) -> Distribution:
        """Create a plan that reads the raw ledger in `source` and persists no stages."""
        return cls(HistoryPlan(spark, source, one_pass=True), terms)

    def under(self, terms: Terms) -> Distribution:
        """Return a plan with different terms, reusing this plan's pool ledger if it covers the new cutoff."""
        new_plan = Distribution(self.history, terms)
        if terms.cutoff <= self.terms.cutoff:
            new_plan.pool_ledger = self.pool_ledger.filter(is_before(terms.cutoff))
        return new_plan

    # Users and collectors

    @once
    def approaches(self) -> DataFrame:
        return self.history.approaches(self.terms.cutoff)

    @once
    def user_activity(self) -> DataFrame:
        return users.user_activity(self.approaches, self.history.protocol_contracts)

    @shared_stage
    def protocol_users(self) -> DataFrame:
        return users.protocol_users(self.approaches, self.history.protocol_contracts)

    @once
    def collectible_accounts(self) -> DataFrame:
        transfers = self.raw.transfers_before(self.terms.cutoff)
        collectible_transfers = collectibles.get_collectible_transfers(
            transfers, self.raw.deployment.collectible_token
        )
        return materialize(collectibles.accounts(collectible_transfers))

    @stage
    def collectible_redeemers(self) -> DataFrame:
        return collectibles.get_redeemers(self.collectible_accounts)

    @stage
    def collectible_holders(self) -> DataFrame:
        return collectibles.get_holders(
            self.collectible_accounts, self.history.protocol_contracts
        )

    @stage
    def collectible_users(self) -> DataFrame:
        return collectibles.collectible_users(
            self.collectible_holders, self.collectible_redeemers
        )

    # Liquidity valuation

    @once
    def share_legs(self) -> DataFrame:
        transfers = self.raw.transfers_before(self.terms.cutoff)
        return ledger.share_legs(
            transfers, self.history.all_pools, self.raw.deployment.trimmed_pools
        )

    @once
    def _ledger_rows(self) -> DataFrame:
        coin_flows, sync_deltas, share_legs = get_concurrently(
            self.raw.spark, self.history, "coin_flows", "sync_deltas", "share_legs"
        )
        return ledger.pool_ledger(
            coin_flows, sync_deltas, share_legs, self.terms.cutoff
        )

    @once
    def pool_ledger(self) -> DataFrame:
        return materialize(self._ledger_rows)

    @once
    def secondary_links(self) -> DataFrame:
        return materialize(
            linking.secondary_links(self.pool_ledger, self.history.hub_token)
        )

    @once
    def standalone_links(self) -> DataFrame:
        """`secondary_links` for jobs that maintain their own ledger. Builds only rows that affect link selection."""
        link_inputs = materialize(
            linking.select_link_inputs(self._ledger_rows, self.history.hub_token)
        )
        return materialize(linking.secondary_links(link_inputs, self.history.hub_token))

    @stage
    def valued_ledger(self) -> DataFrame:
        return valuation.valued_ledger(
            self.pool_ledger,
            self.secondary_links,
            self.history.hub_token,
            self.terms.price_floor_coins,
        )

    @once
    def block_balances(self) -> DataFrame:
        return valuation.block_balances(
            self.pool_ledger, self.secondary_links, self.history.hub_token
        )

    # Liquidity rewards. These read the valued ledger if it is persisted, and avoid building it otherwise.

    @once
    def block_states(self) -> DataFrame:
        if "valued_ledger" in self.stored_stages:
            return materialize(valuation.extract_block_states(self.valued_ledger))
        return materialize(
            valuation.block_states(self.block_balances, self.terms.price_floor_coins)
        )

    @once
    def share_moves(self) -> DataFrame:
        ledger_rows = (
            self.valued_ledger
            if "valued_ledger" in self.stored_stages
            else self.pool_ledger
        )
        return ledger_rows.filter("event = 'Transfer'")

    @shared_stage
    def position_credits(self) -> DataFrame:
        return accrual.position_credits(self.share_moves, self.block_states)

    @once
    def position_rewards(self) -> DataFrame:
        return accrual.position_rewards(self.position_credits)

    @once
    def stake_events(self) -> DataFrame:
        return materialize(self.decode_stakes(self.share_moves, self.raw.deployment))

    def decode_stakes(
        self, share_transfers: DataFrame, deployment: Deployment
    ) -> DataFrame:
        """Decode stake events for the given share transfers. Pass `share_legs` to avoid building the pool ledger."""
        decoded_events = self.history.events(staking.STAKE_EVENTS).filter(
            is_before(self.terms.cutoff)
        )
        return staking.stake_events(decoded_events, share_transfers, deployment)

    @once
    def contract_credits(self) -> DataFrame:
        position_credits, stake_events = get_concurrently(
            self.raw.spark, self, "position_credits", "stake_events"
        )
        return staking.contract_credits(position_credits, stake_events)

    @once
    def staker_rewards(self) -> DataFrame:
        return staking.staker_rewards(self.contract_credits, self.stake_events)

    @stage
    def provider_earnings(self) -> DataFrame:
        return staking.provider_earnings(
            self.staker_rewards,
            self.position_credits,
            self.stake_events,
            self.history.protocol_contracts,
        )

    # Payouts

    @once
    def entitlements(self) -> DataFrame:
        groups = get_concurrently(
            self.raw.spark,
            self,
            "protocol_users",
            "collectible_users",
            "provider_earnings",
        )
        return materialize(payouts.entitlements(*groups))

    @stage
    def address_payouts(self) -> DataFrame:
        return payouts.address_payouts(self.entitlements, self.terms)

    @once
    def payout_breakdown(self) -> DataFrame:
        self.staker_rewards = materialize(self.staker_rewards)
        direct_rewards = staking.filter_direct_rewards(
            self.position_rewards, self.stake_events, self.history.protocol_contracts
        )
        return payouts.payout_breakdown(
            self.entitlements, direct_rewards, self.staker_rewards, self.terms
        )

    @stage
    def payouts_hex(self) -> DataFrame:
        return payouts.payouts_hex(self.address_payouts)

    @stage
    def payout_audit(self) -> DataFrame:
        groups = {
            "redeemers": self.collectible_redeemers,
            "holders": self.collectible_holders,
            "collectible_users": self.collectible_users,
            "users": self.protocol_users,
            "providers": self.provider_earnings,
        }
        return audit.payout_audit(
            self.address_payouts,
            self.history.protocol_contracts,
            groups,
            self.terms,
            self.expected_counts,
        )
