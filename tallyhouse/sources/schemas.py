"""Schema definitions for the five input tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

CHAIN_ORDER = ("block_number", "log_index")


@dataclass(frozen=True)
class InputTable:
    """An input table definition. Rows with the same `key` are duplicates, and `required` columns are non-null."""

    name: str
    schema: StructType
    key: tuple[str, ...]
    required: tuple[str, ...]


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


EVENT_LOGS = InputTable(
    "event_logs",
    _build_schema(
        block_number=LongType(),
        log_index=LongType(),
        block_timestamp=TimestampType(),
        transaction_hash=StringType(),
        address=StringType(),
        topics=ArrayType(StringType()),
        data=StringType(),
    ),
    key=CHAIN_ORDER,
    required=(*CHAIN_ORDER, "block_timestamp", "transaction_hash"),
)

TOKEN_TRANSFERS = InputTable(
    "token_transfers",
    _build_schema(
        block_number=LongType(),
        log_index=LongType(),
        block_timestamp=TimestampType(),
        transaction_hash=StringType(),
        token_address=StringType(),
        from_address=StringType(),
        to_address=StringType(),
        value=StringType(),
    ),
    key=CHAIN_ORDER,
    required=(*CHAIN_ORDER, "block_timestamp", "transaction_hash", "token_address"),
)

CALL_TRACES = InputTable(
    "call_traces",
    _build_schema(
        trace_id=StringType(),
        block_number=LongType(),
        block_timestamp=TimestampType(),
        transaction_hash=StringType(),
        trace_address=StringType(),
        trace_type=StringType(),
        call_type=StringType(),
        from_address=StringType(),
        to_address=StringType(),
        value=DecimalType(38, 0),
        status=LongType(),
    ),
    key=("trace_id",),
    required=("trace_id", "block_number", "block_timestamp", "trace_type"),
)

KNOWN_ADDRESSES = InputTable(
    "known_addresses",
    _build_schema(
        address=StringType(), address_role=StringType(), vault_address=StringType()
    ),
    key=("address",),
    required=("address", "address_role"),
)

EVENT_ABIS = InputTable(
    "event_abis",
    _build_schema(
        signature=StringType(),
        event_name=StringType(),
        inputs=ArrayType(
            _build_schema(
                input_name=StringType(),
                input_type=StringType(),
                is_indexed=BooleanType(),
            )
        ),
    ),
    key=("signature",),
    required=("signature", "event_name", "inputs"),
)

INPUT_TABLES = (EVENT_LOGS, TOKEN_TRANSFERS, CALL_TRACES, KNOWN_ADDRESSES, EVENT_ABIS)
