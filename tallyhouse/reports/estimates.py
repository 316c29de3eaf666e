"""Approximate aggregations using mergeable sketches, whose size is bounded regardless of the input row count."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import double, exprs
from tallyhouse.functions.times import utc_day
from tallyhouse.functions.words import is_zero_address
from tallyhouse.operators.transfers import sound_transfers
from tallyhouse.operators.users import filter_exchange_calls, filter_external_addresses

# HyperLogLog with 2^14 registers: 16 KB at most, and a standard error of 0.8%.
HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# Each task merges the frequent-item sketches of this many input partitions and emits their top-k items.
SKETCHES_PER_MERGE = 64
TRACKED_EMITTERS = 8192
LEADING_EMITTERS = 2000


def estimate_contract_callers(traces: DataFrame, contracts: DataFrame) -> DataFrame:
    """Estimate distinct external callers per exchange contract, plus an 'all' row that exists even with no callers."""
    calls = filter_external_addresses(
        filter_exchange_calls(traces, contracts), "from_address", contracts
    )
    return (
        calls.groupBy("to_address")
        .agg(*exprs(f"hll_sketch_agg(from_address, {HLL_BITS}) AS sketch"))
        .selectExpr("explode(array(to_address, 'all')) AS contract", "sketch")
        .union(traces.sparkSession.sql("SELECT 'all', NULL"))
        .groupBy("contract")
        .agg(*exprs("hll_sketch_estimate(hll_union_agg(sketch)) AS callers"))
    )


def build_daily_sender_sketches(transfers: DataFrame) -> DataFrame:
    """Build an HLL sketch of distinct token senders for each day with at least one sender."""
    return (
        transfers.filter(f"NOT {is_zero_address('from_address')}")
        .groupBy(*exprs(f"{utc_day()} AS day"))
        .agg(*exprs(f"hll_sketch_agg(from_address, {HLL_BITS}) AS sketch"))
    )


def estimate_rolling_senders(sketches: DataFrame, window_days: int = 30) -> DataFrame:
    """Estimate distinct senders over a trailing window of `window_days` days, using only the daily sketches."""
    calendar = sketches.selectExpr("sequence(min(day), max(day)) AS days").selectExpr(
        "explode(days) AS window_end"
    )
    rolling_counts = (
        sketches.selectExpr(
            f"explode(sequence(day, day + {window_days - 1})) AS window_end", "sketch"
        )
        .groupBy("window_end")
        .agg(*exprs("hll_sketch_estimate(hll_union_agg(sketch)) AS senders"))
    )
    return calendar.join(rolling_counts, "window_end", "left").selectExpr(
        "window_end", "coalesce(senders, 0) AS senders"
    )


def estimate_transfer_quantiles(transfers: DataFrame) -> DataFrame:
    """Return each token's valid transfer count and approximate p50, p90 and p99 transfer amounts."""
    quantiles = f"percentile_approx(CAST(value AS DOUBLE), array(0.5D, 0.9D, 0.99D), {QUANTILE_ACCURACY})"
    return (
        sound_transfers(transfers, "token_address")
        .groupBy("token_address")
        .agg(*exprs("count(*) AS transfers", f"{quantiles} AS sizes"))
        .selectExpr(
            "token_address",
            "transfers",
            "sizes[0] AS p50",
            "sizes[1] AS p90",
            "sizes[2] AS p99",
        )
    )


def estimate_frequent_emitters(logs: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return every address that emitted at least `min_share` of the raw logs, with its estimated log_count.

    Each input partition produces one sketch. Sketches are merged in fixed-size groups, and the
    groups' top-k counts are summed by address, so task size does not grow with the input. The count
    error is below 0.1% of all logs. The reporting threshold is 75% of `min_share`, so that this
    error cannot cause false negatives.
    """
    reporting_threshold = 0.75 * min_share
    top_k = f"approx_top_k(address, {LEADING_EMITTERS}, {TRACKED_EMITTERS})"
    # Carry the total log count in a sentinel row with a null address, which always has the largest count.
    counts_with_total = (
        "array_append(top, named_struct('item', CAST(NULL AS STRING), 'count', logs))"
    )
    return (
        logs.filter("address IS NOT NULL")
        .selectExpr(
            "address", f"spark_partition_id() DIV {SKETCHES_PER_MERGE} AS merge"
        )
        .groupBy("merge")
        .agg(*exprs("count(*) AS logs", f"{top_k} AS top"))
        .selectExpr(f"inline({counts_with_total}) AS (address, log_count)")
        .groupBy("address")
        .agg(*exprs("sum(log_count) AS log_count"))
        .orderBy("log_count", ascending=False)
        .limit(int(1 / reporting_threshold) + 2)
        .selectExpr("*", "max(log_count) OVER () AS all_logs")
        .filter(
            f"address IS NOT NULL AND log_count >= {double(reporting_threshold)} * all_logs"
        )
        .drop("all_logs")
    )
