"""Build the pool ledger: trades, reserve changes and share transfers of all pools as signed deltas.

Ledger rows are ordered by (block_timestamp, log_index, leg), and the ledger's *horizon* is its
maximum timestamp. A *position* is one address's holding in one pool.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame

from tallyhouse.functions import amounts
from tallyhouse.functions.amounts import MAX_AMOUNT_DIGITS, ZERO_AMOUNT, to_amount
from tallyhouse.functions.sql import exprs, is_in
from tallyhouse.functions.times import is_before
from tallyhouse.functions.words import is_zero_address
from tallyhouse.operators.decode import LOG_POSITION_COLUMNS, deduplicate_logs
from tallyhouse.operators.scan import RunningSum, previous, with_running_aggregates
from tallyhouse.operators.transfers import IS_VALID_TRANSFER, to_double_entry

TIME_ORDER = ("block_timestamp", "log_index")
LEDGER_ORDER = (*TIME_ORDER, "leg")
POSITION_KEY = ("pool", "address")
DELTA_COLUMNS = (
    "share_delta",
    "supply_delta",
    "reserve0_delta",
    "reserve1_delta",
    "hub_delta",
)
LEDGER_COLUMNS = (
    *LEDGER_ORDER,
    *POSITION_KEY,
    "event",
    "token0",
    "token1",
    *DELTA_COLUMNS,
)

TRIMMED_DIGITS = 3

# Greater than any real log index, so that closing rows sort last in their block.
CLOSING_LOG_INDEX = 1_000_000_001

_COLUMN_DEFAULTS = {
    "leg": "0",
    "address": "''",
    "token0": "''",
    "token1": "''",
} | dict.fromkeys(DELTA_COLUMNS, ZERO_AMOUNT)


def to_ledger_schema(df: DataFrame, **overrides: str) -> DataFrame:
    """Project `df` onto the ledger schema. Columns missing from both `df` and `overrides` default to 0 or ''."""
    column_exprs = (
        _COLUMN_DEFAULTS | {column: column for column in df.columns} | overrides
    )
    return df.selectExpr(
        *(f"{column_exprs[column]} AS {column}" for column in LEDGER_COLUMNS)
    )


def share_amount_expr(trimmed_pools: Sequence[str]) -> str:
    """Return SQL for a share transfer's amount as a digit string, dropping trailing digits for `trimmed_pools`."""
    return f"IF({is_in('token_address', trimmed_pools)}, {amounts.drop_last_digits('value', TRIMMED_DIGITS)}, value)"


def share_legs(
    transfers: DataFrame, pools: DataFrame, trimmed_pools: Sequence[str]
) -> DataFrame:
    """Return a debit and a credit row for each valid pool share transfer with an in-range amount.

    The debit row also carries supply_delta: the transfer's minted amount minus its burned amount.
    """
    minted, burned = (
        f"IF({is_zero_address(column)}, amount, 0)"
        for column in ("from_address", "to_address")
    )
    amount_expr = share_amount_expr(trimmed_pools)
    valid_transfers = transfers.filter(
        f"{IS_VALID_TRANSFER} AND {amounts.fits_amount(amount_expr)}"
    ).selectExpr(
        *LOG_POSITION_COLUMNS,
        "token_address AS pool",
        "from_address",
        "to_address",
        f"{to_amount(amount_expr)} AS amount",
    )
    share_transfers = deduplicate_logs(valid_transfers.join(pools, "pool")).selectExpr(
        "*", f"{minted} - {burned} AS issued"
    )
    return to_double_entry(share_transfers).selectExpr(
        *LOG_POSITION_COLUMNS,
        "leg",
        *POSITION_KEY,
        "token0",
        "token1",
        "leg * amount AS share_delta",
        "IF(leg < 0, issued, 0) AS supply_delta",
    )


_RESERVE_DIGITS = "greatest(length(reserve0), length(reserve1))"
_RESERVE_OVERFLOWS = f"{_RESERVE_DIGITS} > {MAX_AMOUNT_DIGITS}"


def overflowing_pools(syncs: DataFrame) -> DataFrame:
    """Find pools that ever report a reserve too large for exact arithmetic. These are excluded from valuation."""
    return (
        syncs.groupBy("pool")
        .agg(
            *exprs(
                f"count_if({_RESERVE_OVERFLOWS}) AS overflow_syncs",
                "count(*) AS all_syncs",
                f"min(block_timestamp) FILTER (WHERE {_RESERVE_OVERFLOWS}) AS first_overflow",
                f"max({_RESERVE_DIGITS}) AS max_digits",
            )
        )
        .filter("overflow_syncs > 0")
    )


def exact_syncs(syncs: DataFrame, overflow_pools: DataFrame) -> DataFrame:
    """Drop the snapshots of overflowing pools and cast the remaining reserves to numeric amounts."""
    return syncs.join(overflow_pools, "pool", "left_anti").selectExpr(
        *LOG_POSITION_COLUMNS,
        "pool",
        "token0",
        "token1",
        f"{to_amount('reserve0')} AS reserve0",
        f"{to_amount('reserve1')} AS reserve1",
        "hub_reserve",
    )


def sync_deltas(snapshots: DataFrame) -> DataFrame:
    """Compute reserve deltas between each pool's consecutive exact snapshots, starting from zero."""
    previous_reserves = previous("struct(reserve0, reserve1, hub_reserve)")
    return with_running_aggregates(
        snapshots, ["pool"], TIME_ORDER, like=snapshots, earlier=previous_reserves
    ).selectExpr(
        *LOG_POSITION_COLUMNS,
        "pool",
        "token0",
        "token1",
        "reserve0 - coalesce(earlier.reserve0, 0) AS reserve0_delta",
        "reserve1 - coalesce(earlier.reserve1, 0) AS reserve1_delta",
        "hub_reserve - coalesce(earlier.hub_reserve, 0) AS hub_delta",
    )


def coin_flows(trades: DataFrame) -> DataFrame:
    """Return v1 trades with an in-range coin amount, with hub_delta as the signed coin flow into the pool."""
    return trades.filter(amounts.fits_amount("eth")).selectExpr(
        *LOG_POSITION_COLUMNS,
        "pool",
        "event",
        f"IF(event IN ('AddLiquidity', 'TokenPurchase'), 1, -1) * {to_amount('eth')} AS hub_delta",
    )


def with_coin_reserve(flows: DataFrame) -> DataFrame:
    """Add hub_reserve: the pool's coin reserve after each flow."""
    return with_running_aggregates(
        flows, ["pool"], TIME_ORDER, hub_reserve=RunningSum("hub_delta")
    )


def pool_ledger(
    flows: DataFrame, reserve_deltas: DataFrame, legs: DataFrame, cutoff: datetime
) -> DataFrame:
    """Union coin flows, reserve deltas and share legs in the ledger schema, keeping rows before the cutoff."""
    return (
        to_ledger_schema(flows)
        .union(to_ledger_schema(reserve_deltas, event="'Sync'"))
        .union(to_ledger_schema(legs, event="'Transfer'"))
        .filter(is_before(cutoff))
    )


def max_ledger_timestamp(ledger: DataFrame) -> Column:
    """Return the ledger's maximum timestamp as a scalar subquery."""
    return ledger.selectExpr("max(block_timestamp)").scalar()


def build_closing_rows(ledger: DataFrame, end_timestamp: Column) -> DataFrame:
    """Build one 'End' row per position with its closing_shares, so that rewards accrue up to `end_timestamp`."""
    return (
        ledger.groupBy(*POSITION_KEY)
        .agg(*exprs("sum(share_delta) AS closing_shares"))
        .withColumn("block_timestamp", end_timestamp)
        .selectExpr(
            *POSITION_KEY,
            "block_timestamp",
            f"{CLOSING_LOG_INDEX}L AS log_index",
            "0 AS leg",
            "'End' AS event",
            "closing_shares",
        )
    )
