"""Checks for flat user grants paid to addresses with little or no genuine exchange activity."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import double, exprs
from tallyhouse.functions.times import HOUR, seconds_between, utc_day
from tallyhouse.operators.decode import LOG_POSITION_COLUMNS
from tallyhouse.operators.scan import previous, with_running_aggregates
from tallyhouse.operators.users import filter_external_addresses
from tallyhouse.sources.schemas import CHAIN_ORDER


def evaluate_activity_thresholds(
    interactions: DataFrame,
    contracts: DataFrame,
    providers: DataFrame,
    grant_amount: float,
) -> DataFrame:
    """Compute the impact of requiring at least `least_days` distinct active days, for each observed day count.

    `users` counts the addresses that meet the threshold and `excluded` those that do not. Of the latter,
    `excluded_providers` would still qualify as liquidity providers; `freed` totals the grants of the rest.
    """
    active_days = interactions.selectExpr(
        "address", f"{utc_day('block_timestamp')} AS day"
    ).distinct()
    activity = filter_external_addresses(
        active_days.groupBy("address").agg(*exprs("count(*) AS least_days")),
        "address",
        contracts,
    )
    histogram = (
        activity.join(
            providers.selectExpr("address", "true AS provides"), "address", "left"
        )
        .groupBy("least_days")
        .agg(*exprs("count(*) AS addresses", "count(provides) AS providers"))
    )
    # An unpartitioned window is safe: the histogram's row count is bounded by the number of calendar days.
    preceding_window = (
        "OVER (ORDER BY least_days ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    return histogram.selectExpr(
        "least_days",
        "sum(addresses) OVER (ORDER BY least_days DESC) AS users",
        f"ifnull(sum(addresses) {preceding_window}, 0) AS excluded",
        f"ifnull(sum(providers) {preceding_window}, 0) AS excluded_providers",
    ).selectExpr(
        "*", f"(excluded - excluded_providers) * {double(grant_amount)} AS freed"
    )


def find_round_trip_traders(trades: DataFrame, within_seconds: int = HOUR) -> DataFrame:
    """Summarize how often and how quickly each buyer in the v1 `trades` reversed direction within a pool.

    A purchase counts toward `reversals` if the buyer's previous purchase in that pool was in the opposite
    direction, and also toward `round_trips` if the two are at most `within_seconds` apart.
    `quickest_reversal` is the shortest reversal interval, or null if there are no reversals.
    """
    purchases = trades.filter("event IN ('TokenPurchase', 'EthPurchase')").select(
        "pool", "caller", *LOG_POSITION_COLUMNS, "event"
    )
    reversal_seconds_expr = f"IF(earlier.event != event, {seconds_between('earlier.block_timestamp', 'block_timestamp')}, NULL)"
    return (
        with_running_aggregates(
            purchases,
            ["pool", "caller"],
            CHAIN_ORDER,
            earlier=previous("struct(block_timestamp, event)"),
        )
        .selectExpr(
            "caller AS address",
            "earlier IS NULL AS is_first",
            f"{reversal_seconds_expr} AS pause",
        )
        .groupBy("address")
        .agg(
            *exprs(
                "count(*) AS purchases",
                "count_if(is_first) AS pools",
                "count(pause) AS reversals",
                f"count_if(pause <= {within_seconds}) AS round_trips",
                "bigint(min(pause)) AS quickest_reversal",
            )
        )
    )
