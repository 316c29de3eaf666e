"""Identify holders and redeemers of the collectible token, which is redeemed by burning it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.amounts import UNITS_PER_COIN
from tallyhouse.functions.sql import double, exprs, quote
from tallyhouse.functions.words import is_zero_address
from tallyhouse.operators.transfers import to_double_entry, get_in_range_transfers
from tallyhouse.operators.users import filter_external_addresses

HOLDS_A_TOKEN = f"net_amount >= {UNITS_PER_COIN}"
HAS_REDEEMED = "burnt IS NOT NULL"


def get_collectible_transfers(transfers: DataFrame, token_address: str) -> DataFrame:
    """Return the token's valid, deduplicated transfers with in-range values."""
    return get_in_range_transfers(
        transfers.filter(f"token_address = {quote(token_address)}"),
        "from_address",
        "to_address",
    )


def accounts(transfers: DataFrame, *period_cols: str) -> DataFrame:
    """Compute net_amount and burnt per address. burnt is null if the address never sent to the zero address."""
    return (
        to_double_entry(
            transfers.selectExpr("*", f"{is_zero_address('to_address')} AS is_burn")
        )
        .groupBy("address", *period_cols)
        .agg(
            *exprs(
                "sum(leg * amount) AS net_amount",
                "sum(amount) FILTER (WHERE is_burn AND leg < 0) AS burnt",
            )
        )
    )


def get_redeemers(token_accounts: DataFrame) -> DataFrame:
    """Return addresses that burnt any amount, including zero, with the number of whole tokens redeemed."""
    return token_accounts.filter(HAS_REDEEMED).selectExpr(
        "address", f"burnt DIV {UNITS_PER_COIN} AS redeemed"
    )


def get_holders(token_accounts: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return addresses outside the exchange that hold at least one whole token, with their balance in tokens."""
    return filter_external_addresses(
        token_accounts.filter(HOLDS_A_TOKEN), "address", contracts
    ).selectExpr(
        "address", f"CAST(net_amount AS DOUBLE) / {double(UNITS_PER_COIN)} AS balance"
    )


def collectible_users(holders: DataFrame, redeemers: DataFrame) -> DataFrame:
    """Return the distinct addresses of all holders and redeemers."""
    return (
        holders.selectExpr("address").union(redeemers.selectExpr("address")).distinct()
    )
