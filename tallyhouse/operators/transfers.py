"""Validate and deduplicate token transfers, and convert them to double-entry form."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions import amounts
from tallyhouse.functions.sql import exprs
from tallyhouse.operators.decode import LOG_POSITION_COLUMNS

HAS_ADDRESSES = "(from_address IS NOT NULL AND to_address IS NOT NULL)"
IS_VALID_TRANSFER = f"{HAS_ADDRESSES} AND {amounts.is_amount('value')}"
TRANSFER_ADDRESS_COLUMNS = ("token_address", "from_address", "to_address")


def sound_transfers(transfers: DataFrame, *columns: str) -> DataFrame:
    """Return the log position, `columns` and value of each distinct transfer with both addresses and a valid value.

    Deduplication runs after the projection, so that only the selected columns are shuffled.
    """
    return (
        transfers.filter(IS_VALID_TRANSFER)
        .selectExpr(*LOG_POSITION_COLUMNS, *columns, "value")
        .distinct()
    )


def get_in_range_transfers(transfers: DataFrame, *columns: str) -> DataFrame:
    """Return the log position, `columns` and exact amount of each distinct valid transfer with an in-range value."""
    return (
        transfers.filter(f"{IS_VALID_TRANSFER} AND {amounts.fits_amount('value')}")
        .selectExpr(
            *LOG_POSITION_COLUMNS, *columns, f"{amounts.to_amount('value')} AS amount"
        )
        .distinct()
    )


def to_double_entry(transfers: DataFrame) -> DataFrame:
    """Explode each transfer into two rows: leg -1 with the sender as address, and leg 1 with the receiver."""
    other_columns = [
        column
        for column in transfers.columns
        if column not in ("from_address", "to_address")
    ]
    return transfers.selectExpr("*", "explode(array(-1, 1)) AS leg").selectExpr(
        *other_columns, "leg", "IF(leg < 0, from_address, to_address) AS address"
    )


def compute_net_flows(transfers: DataFrame, *period_exprs: str) -> DataFrame:
    """Compute `net`, the amount received minus the amount sent, per token and address over in-range transfers.

    `period_exprs` are additional grouping expressions over the log position columns.
    """
    legs = to_double_entry(get_in_range_transfers(transfers, *TRANSFER_ADDRESS_COLUMNS))
    return legs.groupBy("token_address", "address", *exprs(*period_exprs)).agg(
        *exprs("sum(leg * amount) AS net")
    )
