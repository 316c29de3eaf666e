"""Detect pools whose value appears to be inflated to capture rewards.

Each signal is the logarithm of a ratio that is close to 1 for a stable pool:

    reserve_spike   peak-to-baseline ratio of the reserve used to value the pool
    price_spike     peak-to-baseline ratio of the price of its linking token
    leverage        one plus the ratio of a secondary pool's reward to that of the hub pools that set its price
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import exprs
from tallyhouse.functions.times import seconds_between
from tallyhouse.operators import accrual
from tallyhouse.operators.ledger import TIME_ORDER, max_ledger_timestamp
from tallyhouse.operators.scan import previous, with_running_aggregates
from tallyhouse.operators.skew import prepare_lookup
from tallyhouse.sources.scratch import materialize

SIGNALS = ("reserve_spike", "price_spike", "leverage")

# Standard cutoff for robust z-scores (Iglewicz and Hoaglin, "How to Detect and Handle Outliers", 1993).
FLAG_THRESHOLD = 3.5
# The interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349
# Floor on the spread: even if pools barely differ, a ratio must be about twice its baseline to be flagged.
MIN_SPREAD = 0.2


def compute_pool_signals(block_states: DataFrame) -> DataFrame:
    """Return each pool's kind, reward and signals. Signals that do not apply to a pool are null."""
    linking_tokens = block_states.selectExpr("pool", "linking_token").distinct()
    pools = materialize(accrual.pool_rewards(block_states).join(linking_tokens, "pool"))
    hub_rewards = (
        pools.filter("kind = 'hub'")
        .groupBy("linking_token")
        .agg(*exprs("sum(reward) AS hub_reward"))
    )
    with_horizon = block_states.withColumn(
        "horizon", max_ledger_timestamp(block_states)
    )
    reserve_spikes = _compute_spikes(
        with_horizon, "pool", "hub_balance + linking_balance", "reserve_spike"
    )
    price_spikes = _compute_spikes(
        with_horizon.filter("kind = 'hub'"),
        "linking_token",
        "unit_price",
        "price_spike",
    )
    return (
        pools.join(reserve_spikes, "pool", "left")
        .join(prepare_lookup(price_spikes), "linking_token", "left")
        .join(prepare_lookup(hub_rewards), "linking_token", "left")
        .selectExpr(
            "pool",
            "kind",
            "reward",
            "reserve_spike",
            "price_spike",
            "IF(kind = 'secondary' AND reward > 0, log1p(reward / greatest(hub_reward, 1D)), NULL) AS leverage",
        )
    )


def compute_signal_baselines(signals: DataFrame) -> DataFrame:
    """Compute each signal's median and spread across all pools, using quartiles for robustness to outliers."""
    return (
        _unpivot_signals(signals)
        .groupBy("signal")
        .agg(*exprs("percentile_approx(level, array(0.25D, 0.5D, 0.75D)) AS quartiles"))
        .selectExpr(
            "signal",
            "quartiles[1] AS usual",
            f"greatest((quartiles[2] - quartiles[0]) / {NORMAL_IQR}D, {MIN_SPREAD}D) AS spread",
        )
    )


def compute_manipulation_scores(signals: DataFrame, baselines: DataFrame) -> DataFrame:
    """Add each pool's main_signal, manipulation_score (its highest robust z-score, floored at 0) and flag.

    Pools that earned no reward are never flagged, since they gained nothing.
    """
    max_scores = (
        _unpivot_signals(signals)
        .join(baselines, "signal")
        .filter("level > usual")
        .groupBy("pool")
        .agg(*exprs("max(struct((level - usual) / spread AS score, signal)) AS worst"))
    )
    return (
        signals.join(max_scores, "pool", "left")
        .selectExpr(
            *signals.columns,
            "worst.signal AS main_signal",
            "coalesce(worst.score, 0D) AS manipulation_score",
        )
        .selectExpr(
            "*", f"manipulation_score >= {FLAG_THRESHOLD} AND reward > 0 AS flagged"
        )
    )


def _unpivot_signals(signals: DataFrame) -> DataFrame:
    return signals.unpivot("pool", list(SIGNALS), "signal", "level").filter(
        "level IS NOT NULL"
    )


def _compute_spikes(
    block_states: DataFrame, key_col: str, value_expr: str, output_col: str
) -> DataFrame:
    """Compute the maximum log value minus its time-weighted mean per key, over periods when the value is positive."""
    log_values = block_states.selectExpr(
        key_col, *TIME_ORDER, "horizon", f"ln({value_expr}) AS level"
    )
    return (
        with_running_aggregates(
            log_values,
            [key_col],
            TIME_ORDER,
            backward=True,
            like=block_states,
            until=previous("block_timestamp"),
        )
        .selectExpr(
            key_col,
            "level",
            f"{seconds_between('block_timestamp', 'coalesce(until, horizon)')} AS seconds",
        )
        .filter("level IS NOT NULL AND seconds > 0")
        .groupBy(key_col)
        .agg(
            *exprs(
                f"greatest(max(level) - sum(level * seconds) / sum(seconds), 0D) AS {output_col}"
            )
        )
    )
