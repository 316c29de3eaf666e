"""Completeness and consistency checks for the raw logs and transfers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions import amounts
from tallyhouse.functions.sql import exprs
from tallyhouse.functions.words import is_zero_address, word_to_address, word_to_text
from tallyhouse.operators.balances import ACCOUNT_KEY
from tallyhouse.operators.decode import classify_logs, decode_events
from tallyhouse.operators.scan import RunningSum, with_running_aggregates
from tallyhouse.operators.transfers import (
    IS_VALID_TRANSFER,
    TRANSFER_ADDRESS_COLUMNS,
    to_double_entry,
    compute_net_flows,
    sound_transfers,
)
from tallyhouse.sources.schemas import CHAIN_ORDER
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.settings import EventLayout

TRANSFER_EVENTS = {
    "Transfer": {"sender": "sender", "receiver": "receiver", "amount": "amount"}
}


def profile_signatures(
    logs: DataFrame, layouts: Sequence[EventLayout], contracts: DataFrame
) -> DataFrame:
    """Count total logs, decodable logs, protocol logs and distinct emitters for each signature."""
    emitter_stats = (
        classify_logs(logs, layouts)
        .selectExpr(
            *CHAIN_ORDER,
            "coalesce(signature, 'none') AS signature",
            "event_name",
            "address",
            "event_name IS NOT NULL AND defect IS NULL AS decodes",
        )
        .distinct()
        .groupBy("signature", "event_name", "address")
        .agg(
            *exprs(
                "count(*) AS logs",
                "count_if(decodes) AS decoded",
                "min(block_number) AS first_block",
                "max(block_number) AS last_block",
            )
        )
    )
    return (
        emitter_stats.join(
            contracts.selectExpr("contract AS address", "contract"), "address", "left"
        )
        .groupBy("signature", "event_name")
        .agg(
            *exprs(
                "sum(logs) AS log_count",
                "sum(decoded) AS decoded_logs",
                "sum(IF(contract IS NULL, 0, logs)) AS protocol_logs",
                "count(address) AS emitters",
                "min(first_block) AS first_block",
                "max(last_block) AS last_block",
            )
        )
    )


def find_transfer_log_mismatches(
    transfers: DataFrame, logs: DataFrame, layouts: Sequence[EventLayout]
) -> DataFrame:
    """Return mismatches between the transfer table and the Transfer logs: 'no_log', 'no_transfer' or 'differs'.

    Grouping both sources by log position deduplicates and matches them in a single shuffle.
    """
    transfer_logs = decode_events(logs, layouts, TRANSFER_EVENTS).selectExpr(
        *CHAIN_ORDER,
        "emitter",
        word_to_address("sender"),
        word_to_address("receiver"),
        word_to_text("amount"),
        "true",
    )
    payload_expr = f"struct({', '.join(TRANSFER_ADDRESS_COLUMNS)}, value)"
    return (
        transfers.selectExpr(
            *CHAIN_ORDER, *TRANSFER_ADDRESS_COLUMNS, "value", "false AS is_log"
        )
        .union(transfer_logs)
        .groupBy(*CHAIN_ORDER)
        .agg(
            *exprs(
                f"first({payload_expr}) FILTER (WHERE NOT is_log) AS listed",
                f"first({payload_expr}) FILTER (WHERE is_log) AS logged",
            )
        )
        .filter("NOT listed <=> logged")
        .selectExpr(
            *CHAIN_ORDER,
            """CASE WHEN logged IS NULL THEN 'no_log'
                    WHEN listed IS NULL THEN 'no_transfer'
                    ELSE 'differs' END AS problem""",
            "coalesce(listed.token_address, logged.token_address) AS token_address",
        )
    )


def find_negative_balances(transfers: DataFrame) -> DataFrame:
    """Return accounts with a negative balance after any block, which suggests missing rows or unlogged mints."""
    net_flows = compute_net_flows(transfers, "block_number").filter(
        f"NOT {is_zero_address('address')}"
    )
    raw_legs = to_double_entry(transfers).filter(f"NOT {is_zero_address('address')}")
    return (
        with_running_aggregates(
            net_flows,
            ACCOUNT_KEY,
            ["block_number"],
            like=raw_legs,
            balance=RunningSum("net"),
        )
        .groupBy(*ACCOUNT_KEY)
        .agg(
            *exprs(
                "min(block_number) FILTER (WHERE balance < 0) AS first_block",
                "min(balance) AS lowest_balance",
                "sum(net) AS final_balance",
            )
        )
        .filter("lowest_balance < 0")
    )


def find_oversized_tokens(transfers: DataFrame, pools: DataFrame) -> DataFrame:
    """Return tokens whose amounts exceed the supported precision, with the number of digits to trim.

    A first pass identifies the few affected tokens, so only their transfers are shuffled for counting.
    """
    is_oversized = f"NOT {amounts.fits_amount('value')}"
    max_value_expr = amounts.strip_leading_zeros(f"max({amounts.zero_pad('value')})")
    oversized_tokens = materialize(
        transfers.filter(f"{is_oversized} AND {IS_VALID_TRANSFER}")
        .groupBy("token_address")
        .agg(*exprs(f"{max_value_expr} AS max_value"))
    )
    transfer_counts = (
        sound_transfers(
            transfers.join(oversized_tokens, "token_address", "left_semi"),
            "token_address",
        )
        .groupBy("token_address")
        .agg(*exprs("count(*) AS transfers", f"count_if({is_oversized}) AS oversized"))
    )
    return (
        transfer_counts.join(oversized_tokens, "token_address")
        .join(
            pools.selectExpr("pool AS token_address", "pool"), "token_address", "left"
        )
        .selectExpr(
            *transfer_counts.columns,
            "max_value",
            f"length(max_value) - {amounts.MAX_AMOUNT_DIGITS} AS digits_to_trim",
            "pool IS NOT NULL AS is_pool",
        )
    )
