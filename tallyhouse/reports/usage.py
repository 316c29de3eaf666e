"""Exchange usage reports: indirect users and cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import exprs
from tallyhouse.functions.times import utc_month
from tallyhouse.operators.users import filter_exchange_calls, filter_external_addresses


def find_indirect_users(
    traces: DataFrame, users: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Find transaction senders that called the exchange through other contracts and are not in `users`."""
    calls = traces.filter("transaction_hash IS NOT NULL")
    indirect = filter_exchange_calls(
        calls.filter("trace_address IS NOT NULL"), contracts
    ).selectExpr("transaction_hash")
    senders = (
        calls.filter("trace_address IS NULL")
        .selectExpr("transaction_hash", "from_address", "block_timestamp")
        .distinct()
        .join(indirect.distinct(), "transaction_hash", "left_semi")
        .groupBy(*exprs("from_address AS address"))
        .agg(
            *exprs(
                "count(*) AS transactions",
                "min(block_timestamp) AS first_seen",
                "max(block_timestamp) AS last_seen",
            )
        )
    )
    return filter_external_addresses(senders, "address", contracts).join(
        users, "address", "left_anti"
    )


def user_retention(interactions: DataFrame, contracts: DataFrame) -> DataFrame:
    """Compute monthly active users and retention for cohorts defined by month of first interaction.

    Each collected set and window partition holds at most one entry per month.
    """
    active_months = interactions.groupBy("address").agg(
        *exprs(f"collect_set({utc_month()}) AS months")
    )
    return (
        filter_external_addresses(active_months, "address", contracts)
        .selectExpr("array_min(months) AS cohort_month", "explode(months) AS month")
        .groupBy(
            "cohort_month",
            *exprs("CAST(months_between(month, cohort_month) AS INT) AS months_later"),
        )
        .agg(*exprs("count(*) AS active_users"))
        .selectExpr(
            "*",
            "first(active_users) OVER (PARTITION BY cohort_month ORDER BY months_later) AS cohort_users",
        )
        .selectExpr("*", "active_users / cohort_users AS retention")
    )
