"""Reports on providers, liquidity, tokens and users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import balances
from tallyhouse.plans.distribution import Distribution
from tallyhouse.plans.history import HistoryPlan
from tallyhouse.reports import liquidity, ownership, prices, rankings, usage
from tallyhouse.sources.raw import RawLedger
from tallyhouse.sources.scratch import materialize
from tallyhouse.terms import DEFAULT_TERMS, Terms


def provider_ranking(
    spark: SparkSession, input_folder: str, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Rank all liquidity providers by earnings and include the cumulative share."""
    return rankings.rank_providers(
        Distribution.open(spark, input_folder, terms).provider_earnings
    )


def top_providers(
    spark: SparkSession, input_folder: str, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Return the ten highest-earning holders in each pool."""
    plan = Distribution.open(spark, input_folder, terms)
    return rankings.get_top_providers(
        plan.position_rewards, plan.stake_events, plan.history.protocol_contracts
    )


def payout_concentration(
    spark: SparkSession, input_folder: str, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Measure payout concentration, overall and for each combination of payout reasons."""
    return rankings.compute_payout_concentration(
        Distribution.open(spark, input_folder, terms).address_payouts
    )


def monthly_rewards(
    spark: SparkSession, input_folder: str, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Return each holder's liquidity reward by calendar month, for epoch-based payouts."""
    plan = Distribution.open(spark, input_folder, terms)
    return liquidity.compute_monthly_rewards(
        plan.pool_ledger,
        plan.secondary_links,
        plan.history.hub_token,
        plan.terms.price_floor_coins,
    )


def holding_spells(
    spark: SparkSession, input_folder: str, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Return the continuous holding periods per address and pool, with their time-weighted share balances."""
    plan = Distribution.open(spark, input_folder, terms)
    return liquidity.holding_spells(plan.pool_ledger)


def daily_liquidity(
    spark: SparkSession, input_folder: str, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Return each pool's end-of-day value and its share of the exchange's total liquidity."""
    return liquidity.compute_daily_liquidity(
        Distribution.open(spark, input_folder, terms).block_states
    )


def liquidity_migrations(spark: SparkSession, input_folder: str) -> DataFrame:
    """Find providers who withdrew from a v1 pool and deposited into a v2 pool for the same token within a week."""
    history = HistoryPlan(spark, input_folder)
    return liquidity.liquidity_migrations(
        history.v1_trades, history.raw.transfers, history.v2_pools
    )


def running_token_totals(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return every transfer with running volumes and counts, per token and chain-wide."""
    return balances.compute_running_totals(RawLedger(spark, input_folder).transfers)


def token_balances(
    spark: SparkSession, input_folder: str, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Return the exact balance per address and token at the cutoff."""
    return balances.compute_exact_balances(
        RawLedger(spark, input_folder).transfers_before(terms.cutoff)
    )


def underlying_holdings(
    spark: SparkSession, input_folder: str, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Return the tokens each address owns at the cutoff, directly or through pool shares and stakes."""
    plan = Distribution(HistoryPlan(spark, input_folder), terms)
    share_legs = materialize(plan.share_legs)
    pool_tokens = plan.history.registry.selectExpr(
        "explode(array(token0, token1)) AS token_address", "pool AS address"
    )
    direct_balances = balances.compute_exact_balances(
        plan.raw.transfers_before(terms.cutoff)
    )
    return ownership.underlying_holdings(
        direct_balances,
        pool_tokens,
        share_legs,
        plan.decode_stakes(share_legs, plan.raw.deployment),
    )


def token_holder_snapshots(spark: SparkSession, input_folder: str) -> DataFrame:
    """Report each token's month-end holders of at least one whole token, to compare candidate snapshot dates."""
    history = HistoryPlan(spark, input_folder)
    return balances.build_holder_snapshots(
        history.raw.transfers, history.protocol_contracts
    )


def daily_price_bars(
    spark: SparkSession, input_folder: str, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Return daily OHLC bars and the time-weighted average of each token's hub price."""
    return prices.daily_price_bars(
        HistoryPlan(spark, input_folder).token_prices(terms.price_floor_coins)
    )


def daily_transfer_value(
    spark: SparkSession, input_folder: str, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Return the total transfer value per token and day, using the hub price as of each transfer."""
    history = HistoryPlan(spark, input_folder)
    quotes = history.token_prices(terms.price_floor_coins)
    return prices.daily_transfer_value(history.raw.transfers, quotes, history.hub_token)


def user_evidence(
    spark: SparkSession, input_folder: str, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Report each user's qualifying calls and transfers, flagging users who qualify only through failed calls."""
    return Distribution.open(spark, input_folder, terms).user_activity.drop(
        "active_days"
    )


def indirect_users(
    spark: SparkSession, input_folder: str, terms: Terms = DEFAULT_TERMS
) -> DataFrame:
    """Find accounts that used the exchange only through other contracts and so are ineligible for the user grant."""
    plan = Distribution.open(spark, input_folder, terms)
    traces = plan.raw.traces_before(terms.cutoff)
    return usage.find_indirect_users(
        traces, plan.protocol_users, plan.history.protocol_contracts
    )


def user_retention(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return monthly user retention, with cohorts defined by the month of first interaction."""
    history = HistoryPlan(spark, input_folder)
    return usage.user_retention(history.approaches(), history.protocol_contracts)
