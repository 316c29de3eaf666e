"""Reports on liquidity and liquidity rewards over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from tallyhouse.functions.sql import exprs
from tallyhouse.functions.times import (
    DAY,
    start_of_day,
    seconds_between,
    utc_day,
    utc_month,
)
from tallyhouse.functions.words import is_zero_address
from tallyhouse.operators import accrual, valuation
from tallyhouse.operators.ledger import (
    POSITION_KEY,
    TIME_ORDER,
    to_ledger_schema,
    max_ledger_timestamp,
)
from tallyhouse.operators.scan import (
    LastValue,
    RunningSum,
    previous,
    with_running_aggregates,
)
from tallyhouse.operators.skew import prepare_lookup
from tallyhouse.operators.transfers import IS_VALID_TRANSFER
from tallyhouse.sources.scratch import materialize

MIGRATION_SECONDS = 7 * DAY

_IS_HOLDER_TRANSFER = f"event = 'Transfer' AND NOT {is_zero_address('address')}"


def compute_daily_liquidity(block_states: DataFrame) -> DataFrame:
    """Return each pool's end-of-day share supply, value and share of total value for every day since its first row."""
    end_timestamp = max_ledger_timestamp(block_states)
    balances = _forward_fill_daily(
        block_states,
        ["pool", "linking_token"],
        ["share_supply", "hub_balance", "linking_balance"],
        end_timestamp,
    )
    prices = _forward_fill_daily(
        block_states.filter("kind = 'hub'"),
        ["linking_token"],
        ["unit_price"],
        end_timestamp,
    )
    pool_values = materialize(
        balances.join(prices, ["linking_token", "ledger_day"], "left")
        .fillna(0, ["unit_price"])
        .selectExpr(
            "pool",
            "ledger_day",
            "share_supply",
            f"{valuation.POOL_VALUE} AS pool_value",
        )
    )
    daily_totals = pool_values.groupBy("ledger_day").agg(
        *exprs("sum(pool_value) AS total_value")
    )
    return pool_values.join(prepare_lookup(daily_totals), "ledger_day").selectExpr(
        *pool_values.columns, "try_divide(pool_value, total_value) + 0D AS value_share"
    )


def _forward_fill_daily(
    block_states: DataFrame,
    key_cols: list[str],
    state_cols: list[str],
    end_timestamp: Column,
) -> DataFrame:
    """Return each key's end-of-day state, forward-filled over inactive days through `end_timestamp`.

    Each window partition has at most one row per day.
    """
    next_active_day = f"lead(active_day) OVER (PARTITION BY {', '.join(key_cols)} ORDER BY active_day)"
    return (
        block_states.groupBy(*key_cols, *exprs(f"{utc_day()} AS active_day"))
        .agg(
            *exprs(
                f"max_by(struct({', '.join(state_cols)}), struct(block_timestamp, log_index)) AS state"
            )
        )
        .withColumn("horizon", end_timestamp)
        .selectExpr(
            "*", f"coalesce({next_active_day} - 1, {utc_day('horizon')}) AS through"
        )
        .selectExpr(
            *key_cols, "explode(sequence(active_day, through)) AS ledger_day", "state.*"
        )
    )


def compute_monthly_rewards(
    ledger: DataFrame, links: DataFrame, hub_token: str, price_floor_coins: int
) -> DataFrame:
    """Return each holder's reward and number of contributing pools by calendar month of accrual.

    A synthetic zero-delta event is inserted for every position that holds shares at a month boundary.
    This prevents credits from spanning two months, so the standard accrual logic can be reused.
    """
    month_start_positions = materialize(_get_month_start_positions(ledger))
    month_start_pools = month_start_positions.selectExpr(
        "pool", "token0", "token1", "block_timestamp"
    ).distinct()
    pool_events = ledger.union(
        to_ledger_schema(month_start_pools, event="'Turn'", log_index="-1L")
    )
    position_events = ledger.filter(_IS_HOLDER_TRANSFER).union(
        to_ledger_schema(month_start_positions, event="'Turn'", log_index="-1L")
    )
    balances = valuation.block_balances(pool_events, links, hub_token)
    block_states = materialize(valuation.block_states(balances, price_floor_coins))
    return (
        accrual.settle_positions(position_events, block_states)
        .filter("balance != delta AND since < block_timestamp")
        .groupBy(*exprs(f"{utc_month('since')} AS reward_month", "address"))
        .agg(*exprs("count(DISTINCT pool) AS pools", "sum(earned) AS reward"))
    )


def _get_month_start_positions(ledger: DataFrame) -> DataFrame:
    """Return one row per position for each month start at which it holds shares.

    Each window partition has at most one row per month.
    """
    position_window = "OVER (PARTITION BY pool, address ORDER BY month)"
    return (
        ledger.filter(_IS_HOLDER_TRANSFER)
        .groupBy(*POSITION_KEY, "token0", "token1", *exprs(f"{utc_month()} AS month"))
        .agg(*exprs("sum(share_delta) AS net"))
        .withColumn("horizon", max_ledger_timestamp(ledger))
        .selectExpr(
            "*",
            f"sum(net) {position_window} AS shares",
            f"coalesce(lead(month) {position_window}, {utc_month('horizon')}) AS through",
        )
        .filter("shares != 0 AND month < through")
        .selectExpr(
            "*",
            "explode(sequence(add_months(month, 1), through, INTERVAL 1 MONTH)) AS turn",
        )
        .selectExpr(
            *POSITION_KEY,
            "token0",
            "token1",
            f"{start_of_day('turn')} AS block_timestamp",
        )
    )


def holding_spells(ledger: DataFrame) -> DataFrame:
    """Return each continuous period of at least one second in which a position had a positive balance.

    A period that is still open has a null spell_end and is measured up to the latest ledger timestamp.
    """
    block_deltas = (
        ledger.filter(_IS_HOLDER_TRANSFER)
        .groupBy(*POSITION_KEY, "block_timestamp")
        .agg(*exprs("sum(share_delta) AS net"))
    )
    balances = with_running_aggregates(
        block_deltas,
        POSITION_KEY,
        ["block_timestamp"],
        shares=RunningSum("net"),
        since=previous("block_timestamp"),
    )
    latest_start = LastValue(
        "IF(shares > 0 AND shares - net <= 0, block_timestamp, NULL)"
    )
    periods = (
        with_running_aggregates(
            balances, POSITION_KEY, ["block_timestamp"], spell_start=latest_start
        )
        .filter("shares > 0 OR shares - net > 0")
        .groupBy(*POSITION_KEY, "spell_start")
        .agg(
            *exprs(
                "max(block_timestamp) AS last_change",
                "max_by(shares, block_timestamp) AS last_shares",
                "max(shares) AS peak_shares",
                f"""sum(CAST(shares - net AS DOUBLE) * {seconds_between("since", "block_timestamp")})
                    FILTER (WHERE shares - net > 0) AS share_seconds""",
            )
        )
    )
    trailing_share_seconds = (
        f"CAST(last_shares AS DOUBLE) * {seconds_between('last_change', 'until')}"
    )
    duration = seconds_between("spell_start", "until")
    return (
        periods.withColumn("horizon", max_ledger_timestamp(ledger))
        .selectExpr("*", "IF(last_shares > 0, horizon, last_change) AS until")
        .filter("spell_start < until")
        .selectExpr(
            *POSITION_KEY,
            "spell_start",
            "IF(last_shares > 0, NULL, last_change) AS spell_end",
            f"{duration} AS held_seconds",
            "peak_shares",
            f"(coalesce(share_seconds, 0D) + {trailing_share_seconds}) / {duration} AS mean_shares",
        )
    )


def liquidity_migrations(
    trades: DataFrame,
    transfers: DataFrame,
    v2_pools: DataFrame,
    max_delay_seconds: int = MIGRATION_SECONDS,
) -> DataFrame:
    """Find v1 withdrawals followed within `max_delay_seconds` by a v2 share mint for the same provider and token.

    Only the first subsequent mint can match, so this uses an as-of join rather than a range join.
    """
    v1_withdrawals = trades.filter("event = 'RemoveLiquidity'").selectExpr(
        "caller AS provider", "token", *TIME_ORDER, "block_number", "pool AS v1_pool"
    )
    v2_mints = (
        transfers.filter(
            f"{is_zero_address('from_address')} AND {IS_VALID_TRANSFER} AND value RLIKE '[1-9]'"
        )
        .selectExpr("to_address AS provider", "token_address AS pool", *TIME_ORDER)
        .join(v2_pools, "pool")
        .selectExpr(
            "provider", "explode(array(token0, token1)) AS token", *TIME_ORDER, "pool"
        )
        .distinct()
    )
    events = v1_withdrawals.unionByName(v2_mints, allowMissingColumns=True)
    next_mint = LastValue("IF(pool IS NULL, NULL, struct(pool, block_timestamp))")
    return (
        with_running_aggregates(
            events, ["provider", "token"], TIME_ORDER, backward=True, entry=next_mint
        )
        .selectExpr(
            "block_number",
            "log_index",
            "provider",
            "v1_pool",
            "entry.pool AS v2_pool",
            f"{seconds_between('block_timestamp', 'entry.block_timestamp')} AS delay_seconds",
        )
        .filter(f"v1_pool IS NOT NULL AND delay_seconds <= {max_delay_seconds}")
    )
