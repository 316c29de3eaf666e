"""Compute token balances from the transfer history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions import amounts
from tallyhouse.functions.amounts import UNITS_PER_COIN, ZERO_AMOUNT
from tallyhouse.functions.sql import exprs
from tallyhouse.functions.times import seconds_between, utc_month
from tallyhouse.functions.words import is_zero_address
from tallyhouse.operators.ledger import TIME_ORDER
from tallyhouse.operators.scan import RunningSum, previous, with_running_aggregates
from tallyhouse.operators.transfers import (
    TRANSFER_ADDRESS_COLUMNS,
    to_double_entry,
    get_in_range_transfers,
    compute_net_flows,
    sound_transfers,
)
from tallyhouse.operators.users import filter_external_addresses
from tallyhouse.sources.scratch import materialize

ACCOUNT_KEY = ("token_address", "address")
PART_COLUMNS = ("high", "middle", "low")


def compute_exact_balances(transfers: DataFrame) -> DataFrame:
    """Return every non-zero balance as a decimal string, exact even for amounts of 256 bits or more."""
    split_transfers = sound_transfers(transfers, *TRANSFER_ADDRESS_COLUMNS).selectExpr(
        *TRANSFER_ADDRESS_COLUMNS,
        *(
            f"{part} AS {name}"
            for name, part in zip(PART_COLUMNS, amounts.split_into_parts("value"))
        ),
    )
    part_sums = (
        to_double_entry(split_transfers)
        .groupBy(*ACCOUNT_KEY)
        .agg(*exprs(*(f"sum(leg * {name}) AS {name}" for name in PART_COLUMNS)))
    )
    return with_exact_text(
        part_sums.filter(f"NOT {amounts.parts_are_zero(*PART_COLUMNS)}"),
        PART_COLUMNS,
        "balance",
    )


def with_exact_text(
    rows: DataFrame, part_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Replace a number's three part columns, of any magnitude and sign, with one decimal string column."""
    (high, middle, low), other_cols = part_cols, rows.drop(*part_cols).columns
    return (
        rows.selectExpr("*", f"{high} = 0 AND {middle} = 0 AS short")
        .selectExpr(
            "*",
            f"IF(short, {low} < 0, {amounts.parts_are_negative(*part_cols)}) AS negative",
        )
        .selectExpr(
            *other_cols,
            "short",
            "negative",
            *(f"IF(negative, -1, 1) * {part} AS {part}" for part in part_cols),
        )
        .selectExpr(
            "*",
            f"IF(short, CAST({low} AS STRING), {amounts.parts_to_text(*part_cols)}) AS digits",
        )
        .selectExpr(
            *other_cols, f"concat(IF(negative, '-', ''), digits) AS {output_col}"
        )
    )


def add_up_balances(rows: DataFrame) -> DataFrame:
    """Sum balances per account and drop accounts with a zero balance."""
    return (
        rows.groupBy(*ACCOUNT_KEY)
        .agg(*exprs("sum(balance) AS balance"))
        .filter("balance != 0")
    )


def build_holder_snapshots(
    transfers: DataFrame, contracts: DataFrame, min_balance: int = UNITS_PER_COIN
) -> DataFrame:
    """Return the holder count, total balance and largest balance for each token and month end.

    Only external addresses holding at least `min_balance` are included.
    """
    monthly_flows = materialize(compute_net_flows(transfers, f"{utc_month()} AS month"))
    monthly_flows = monthly_flows.withColumn(
        "last_month", monthly_flows.selectExpr("max(month)").scalar()
    )
    # An account has at most one row per month here, so a plain window is safe from skew.
    account_window = "OVER (PARTITION BY token_address, address ORDER BY month)"
    balance_intervals = monthly_flows.selectExpr(
        *ACCOUNT_KEY,
        "month",
        f"coalesce(add_months(lead(month) {account_window}, -1), last_month) AS through",
        f"sum(net) {account_window} AS balance",
    ).filter(f"balance >= {min_balance} AND NOT {is_zero_address('address')}")
    holdings = filter_external_addresses(
        balance_intervals, "address", contracts
    ).selectExpr("token_address", "month", "through", "balance")
    token_month_ranges = monthly_flows.groupBy("token_address").agg(
        *exprs("min(month)", "max(last_month)", "NULL")
    )
    return (
        holdings.union(token_month_ranges)
        .selectExpr(
            "token_address",
            "explode(sequence(month, through, INTERVAL 1 MONTH)) AS snapshot_month",
            "balance",
        )
        .groupBy("token_address", "snapshot_month")
        .agg(
            *exprs(
                "count(balance) AS holders",
                f"coalesce(sum(balance), {ZERO_AMOUNT}) AS held",
                f"coalesce(max(balance), {ZERO_AMOUNT}) AS largest",
            )
        )
    )


def compute_running_totals(transfers: DataFrame) -> DataFrame:
    """Return each in-range transfer with running totals through the end of its block and lagged values.

    token_volume and previous_value are per token; chain_transfers and gap_seconds span all tokens.
    """
    in_range_transfers = materialize(get_in_range_transfers(transfers, "token_address"))
    # Add each block's volume as a synthetic row that sorts before its transfers, so they all get the same total.
    block_volumes = in_range_transfers.groupBy("token_address", "block_timestamp").agg(
        *exprs("-1L AS log_index", "sum(amount) AS volume")
    )
    token_totals = with_running_aggregates(
        in_range_transfers.unionByName(block_volumes, allowMissingColumns=True),
        ["token_address"],
        TIME_ORDER,
        token_volume=RunningSum("volume"),
        previous_value=previous("amount"),
    ).filter("amount IS NOT NULL")
    block_counts = in_range_transfers.groupBy("block_timestamp").agg(
        *exprs("min(log_index) AS log_index", "count(*) AS transfers")
    )
    chain_totals = with_running_aggregates(
        block_counts,
        [],
        TIME_ORDER,
        chain_transfers=RunningSum("transfers"),
        last_block=previous("block_timestamp"),
    ).withColumnRenamed("log_index", "first_log")
    gap_expr = f"coalesce({seconds_between('last_block', 'block_timestamp')}, 0)"
    return token_totals.join(chain_totals, "block_timestamp").selectExpr(
        "block_number",
        "log_index",
        "token_address",
        "token_volume",
        "chain_transfers",
        "previous_value",
        f"IF(log_index = first_log, {gap_expr}, 0) AS gap_seconds",
    )
