"""Identify the exchange's users and summarize their activity.

A *contact* is an interaction (a call or transfer) from an external address. The exchange's own routers
are by far the busiest callers, so interactions are always aggregated per address before they are excluded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import exprs
from tallyhouse.functions.times import utc_day, utc_hour
from tallyhouse.operators.skew import prepare_lookup
from tallyhouse.sources.scratch import materialize


def filter_exchange_addresses(
    df: DataFrame, column: str, contracts: DataFrame
) -> DataFrame:
    """Keep rows where `column` is one of the exchange's contracts."""
    return df.join(contracts.selectExpr(f"contract AS {column}"), column, "left_semi")


def filter_external_addresses(
    df: DataFrame, column: str, contracts: DataFrame
) -> DataFrame:
    """Keep rows where `column` is non-null and not one of the exchange's contracts."""
    return df.filter(f"{column} IS NOT NULL").join(
        contracts.selectExpr(f"contract AS {column}"), column, "left_anti"
    )


def filter_exchange_calls(traces: DataFrame, contracts: DataFrame) -> DataFrame:
    """Keep traces of type 'call' that target the exchange, regardless of call depth or status."""
    return filter_exchange_addresses(
        traces.filter("call_type = 'call'"), "to_address", contracts
    )


def approaches(
    traces: DataFrame,
    transfers: DataFrame,
    contracts: DataFrame,
    listed_tokens: DataFrame,
) -> DataFrame:
    """Return every interaction in which an address called the exchange or sent it a listed token or pool shares.

    kind is 'call' or 'transfer'. Duplicate input rows are preserved and share the same kind and contact_id.
    """
    common_columns = ("from_address AS address", "to_address", "block_timestamp")
    calls = filter_exchange_calls(traces, contracts).selectExpr(
        *common_columns,
        "'call' AS kind",
        "trace_id AS contact_id",
        "status <=> 0 AS failed",
    )
    deposits = (
        filter_exchange_addresses(transfers, "to_address", contracts)
        .join(prepare_lookup(listed_tokens), "token_address", "left_semi")
        .selectExpr(
            *common_columns,
            "'transfer'",
            "concat_ws(':', block_number, log_index)",
            "false",
        )
    )
    return calls.union(deposits)


def protocol_users(interactions: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return the distinct external addresses that interacted with the exchange."""
    return filter_external_addresses(
        interactions.selectExpr("address").distinct(), "address", contracts
    )


def user_activity(interactions: DataFrame, contracts: DataFrame) -> DataFrame:
    """Summarize each user's qualifying interactions. failed_only is true if all of them are failed calls."""
    activity = (
        interactions.distinct()
        .groupBy("address")
        .agg(
            *exprs(
                "count_if(kind = 'call') AS calls",
                "count_if(failed) AS failed_calls",
                "count_if(kind = 'transfer') AS transfers",
                "count(DISTINCT to_address) AS contracts",
                f"count(DISTINCT {utc_day()}) AS active_days",
                "min(block_timestamp) AS first_contact",
                "max(block_timestamp) AS last_contact",
                "every(failed) AS failed_only",
            )
        )
    )
    return filter_external_addresses(activity, "address", contracts)


def get_user_interaction_times(
    interactions: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Return the distinct (address, block_timestamp) pairs of user interactions.

    The anti join that excludes exchange contracts has the hour in its key to avoid skew from busy contracts.
    """
    interaction_times = materialize(
        interactions.selectExpr(
            "address", "block_timestamp", f"{utc_hour()} AS hour"
        ).distinct()
    )
    contract_hours = materialize(
        filter_exchange_addresses(
            interaction_times.selectExpr("address", "hour").distinct(),
            "address",
            contracts,
        )
    )
    return interaction_times.join(
        contract_hours, ["address", "hour"], "left_anti"
    ).drop("hour")
