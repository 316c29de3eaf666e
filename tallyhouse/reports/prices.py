"""Reports that use the price history."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.amounts import UNITS_PER_COIN
from tallyhouse.functions.sql import double, exprs, quote
from tallyhouse.functions.times import DAY, utc_day
from tallyhouse.operators.scan import LastValue, with_running_aggregates
from tallyhouse.operators.transfers import get_in_range_transfers


def daily_price_bars(prices: DataFrame) -> DataFrame:
    """Return each token's OHLC bar and time-weighted average price for every day with price updates.

    A price that overflows its column is reported as null, but its true value is used in the average.
    Both window partitions are bounded: a token has at most one price per second and one bar per day.
    """
    second_of_day = f"pmod(unix_seconds(block_timestamp), {DAY})"
    bars = (
        prices.selectExpr(
            "token",
            "price",
            "unit_price",
            f"{utc_day()} AS price_day",
            f"{second_of_day} AS at",
        )
        .selectExpr(
            "*",
            f"lead(at, 1, {DAY}) OVER (PARTITION BY token, price_day ORDER BY at) - at AS lasts",
        )
        .groupBy("token", "price_day")
        .agg(
            *exprs(
                "count(*) AS updates",
                "min_by(price, at) AS open_price",
                "IF(count(price) = count(*), max(price), NULL) AS high_price",
                "min(price) AS low_price",
                "max_by(price, at) AS close_price",
                "min(at) AS opens",
                "sum(unit_price * lasts) AS area",
                "max_by(unit_price, at) AS closes_at",
            )
        )
    )
    previous_close = "lag(closes_at) OVER (PARTITION BY token ORDER BY price_day)"
    return bars.selectExpr(
        "* EXCEPT (opens, area, closes_at)",
        f"coalesce(({previous_close} * opens + area) / {DAY}, area / ({DAY} - opens)) AS mean_price",
    )


def daily_transfer_value(
    transfers: DataFrame, prices: DataFrame, hub_token: str
) -> DataFrame:
    """Return the transfer count, unpriced transfer count and total value in coins per token and day.

    Each transfer is valued at the latest price as of its block.
    """
    block_totals = (
        get_in_range_transfers(transfers, "token_address")
        .groupBy("token_address", "block_timestamp")
        .agg(*exprs("count(*) AS transfers", "sum(amount) AS amount"))
    )
    quotes = prices.selectExpr(
        "token AS token_address", "block_timestamp", "unit_price AS quoted"
    )
    # Quote rows have a null `transfers`, so they sort before the transfers in the same block.
    events = block_totals.unionByName(quotes, allowMissingColumns=True)
    return (
        with_running_aggregates(
            events,
            ["token_address"],
            ["block_timestamp", "transfers"],
            latest=LastValue("quoted"),
        )
        .filter("transfers IS NOT NULL")
        .selectExpr(
            "*",
            f"IF(token_address = {quote(hub_token)}, 1D, coalesce(latest, 0D)) AS price",
        )
        .groupBy(*exprs("token_address", f"{utc_day()} AS transfer_day"))
        .agg(
            *exprs(
                "sum(transfers) AS transfers",
                "sum(IF(price = 0, transfers, 0)) AS unpriced",
                f"sum(CAST(amount AS DOUBLE) * price) / {double(UNITS_PER_COIN)} AS coins",
            )
        )
    )
