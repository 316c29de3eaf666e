"""Build small ledgers for tests. All addresses, signatures and amounts are synthetic."""

from __future__ import annotations

import hashlib
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.functions.words import ZERO_ADDRESS
from tallyhouse.sources import schemas
from tallyhouse.sources.schemas import InputTable

START = datetime(2020, 5, 1, tzinfo=UTC)


def address(name: str) -> str:
    return "0x" + hashlib.sha256(name.encode()).hexdigest()[:40]


def signature(event: str) -> str:
    return "0x" + hashlib.sha256(event.encode()).hexdigest()


def encode_word(value: int | str) -> str:
    return f"{int(value, 16) if isinstance(value, str) else value:064x}"


HUB, COLLECTIBLE, V1_FACTORY, V2_FACTORY, ROUTER = map(
    address, ["hub", "collectible", "v1", "v2", "router"]
)
TRIMMED_POOL, EXCLUDED_STAKING, FRONT, VAULT = map(
    address, ["trimmed", "excluded", "front", "vault"]
)

ROLES = {
    HUB: "hub_token",
    COLLECTIBLE: "collectible_token",
    V1_FACTORY: "v1_factory",
    V2_FACTORY: "v2_factory",
    ROUTER: "router",
    TRIMMED_POOL: "trimmed_pool",
    EXCLUDED_STAKING: "excluded_staking",
    FRONT: "staking_front",
}

# ABI inputs for each event. An asterisk marks an indexed input, and the type defaults to uint256.
EVENTS = {
    "NewExchange": "*token:address *exchange:address",
    "PairCreated": "*token0:address *token1:address pair:address pair_count",
    "Sync": "reserve0:uint112 reserve1:uint112",
    "TokenPurchase": "*buyer:address *eth_sold *tokens_bought",
    "EthPurchase": "*buyer:address *tokens_sold *eth_bought",
    "AddLiquidity": "*provider:address *eth_amount *token_amount",
    "RemoveLiquidity": "*provider:address *eth_amount *token_amount",
    "Staked": "*user:address amount",
    "Withdrawn": "*user:address amount",
    "FrontStaked": "*user:address amount total memo:bytes",
    "FrontUnstaked": "*user:address amount total memo:bytes",
    "Transfer": "*sender:address *receiver:address amount",
    "Noted": "note:bytes *author:address grade",
    "Paused": "",
}


def write_rows(rows: list[dict], table: InputTable, path: Path) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(table.schema)), path)


class Chain:
    """Accumulates the rows of a test ledger. All rows in a block belong to a single transaction."""

    def __init__(self) -> None:
        self.logs: list[dict] = []
        self.transfers: list[dict] = []
        self.traces: list[dict] = []
        self._next_index = 0
        self.at(0)

    def at(self, block_time: int | datetime) -> Chain:
        """Set the block for subsequent rows, given a timestamp or an offset in seconds from `START`."""
        timestamp = (
            block_time
            if isinstance(block_time, datetime)
            else START + timedelta(seconds=block_time)
        )
        block_number = int(timestamp.timestamp())
        self._block = {
            "block_number": block_number,
            "block_timestamp": timestamp,
            "transaction_hash": "0x" + encode_word(block_number),
        }
        return self

    def emit(
        self, emitter: str | None, event: str, *values: int | str, **overrides: object
    ) -> Chain:
        """Append an event log. Values beyond its inputs become extra data words; `overrides` replace raw columns."""
        indexed_positions = {
            i for i, field in enumerate(EVENTS[event].split()) if field.startswith("*")
        }
        topics = [
            signature(event),
            *("0x" + encode_word(values[i]) for i in sorted(indexed_positions)),
        ]
        data = "0x" + "".join(
            encode_word(value)
            for i, value in enumerate(values)
            if i not in indexed_positions
        )
        self.logs.append(
            self._place()
            | {"address": emitter, "topics": topics, "data": data}
            | overrides
        )
        return self

    def v1_pool(self, pool: str, token: str) -> Chain:
        return self.emit(V1_FACTORY, "NewExchange", token, pool)

    def v2_pool(self, pool: str, token0: str, token1: str) -> Chain:
        return self.emit(V2_FACTORY, "PairCreated", token0, token1, pool, 1)

    def sync(self, pool: str, reserve0: int, reserve1: int) -> Chain:
        return self.emit(pool, "Sync", reserve0, reserve1)

    def transfer(
        self,
        token: str,
        sender: str | None,
        receiver: str | None,
        value: int | str | None,
    ) -> Chain:
        raw_value = str(value) if isinstance(value, int) else value
        self.transfers.append(
            self._place()
            | {
                "token_address": token,
                "from_address": sender,
                "to_address": receiver,
                "value": raw_value,
            }
        )
        return self

    def mint(self, token: str, receiver: str, value: int) -> Chain:
        return self.transfer(token, ZERO_ADDRESS, receiver, value)

    def burn(self, token: str, sender: str, value: int) -> Chain:
        return self.transfer(token, sender, ZERO_ADDRESS, value)

    def call(
        self, caller: str | None, callee: str | None, **overrides: object
    ) -> Chain:
        defaults = {
            "trace_id": f"trace {len(self.traces)}",
            "trace_type": "call",
            "call_type": "call",
            "status": 1,
        }
        self.traces.append(
            self._block
            | defaults
            | {"from_address": caller, "to_address": callee, "value": 0}
            | overrides
        )
        return self

    def write(self, output_dir: Path) -> str:
        """Write the five input tables as Parquet and return the directory path."""
        roles = [
            {
                "address": known_address,
                "address_role": role,
                "vault_address": VAULT if known_address == FRONT else None,
            }
            for known_address, role in ROLES.items()
        ]
        abis = [
            {
                "signature": signature(event),
                "event_name": event,
                "inputs": list(map(_parse_event_input, inputs.split())),
            }
            for event, inputs in EVENTS.items()
        ]
        for table, rows in (
            (schemas.EVENT_LOGS, self.logs),
            (schemas.TOKEN_TRANSFERS, self.transfers),
            (schemas.CALL_TRACES, self.traces),
            (schemas.KNOWN_ADDRESSES, roles),
            (schemas.EVENT_ABIS, abis),
        ):
            write_rows(rows, table, output_dir / f"{table.name}.parquet")
        return str(output_dir)

    def _place(self) -> dict:
        self._next_index += 1
        return self._block | {"log_index": self._next_index - 1}


def _parse_event_input(field: str) -> dict:
    name, _, input_type = field.lstrip("*").partition(":")
    return {
        "input_name": name,
        "input_type": input_type or "uint256",
        "is_indexed": field.startswith("*"),
    }
