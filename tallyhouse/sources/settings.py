"""Loaders that collect the two settings tables, so their values can be pushed down to scans as literal filters."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from tallyhouse.sources.schemas import EVENT_ABIS, KNOWN_ADDRESSES, InputTable

MAX_SETTINGS_ROWS = 100_000


class SettingsError(ValueError):
    """Raised when a settings table is incomplete or inconsistent."""


@dataclass(frozen=True)
class Deployment:
    """The contract addresses that identify an exchange on the ledger.

    Attributes:
        hub_token: the token in which all liquidity is valued.
        collectible_token: the token whose holders and redeemers get a flat grant.
        v1_factory: the factory that emits creation events for v1 pools.
        v2_factory: the factory that emits creation events for v2 pools.
        routers: the exchange's entry point contracts.
        trimmed_pools: pools whose share amounts have trailing digits truncated to fit exact arithmetic.
        excluded_staking: contracts excluded because their stake events have different semantics.
        vaults: maps each staking front contract to the address that holds the shares staked through it.
    """

    hub_token: str
    collectible_token: str
    v1_factory: str
    v2_factory: str
    routers: tuple[str, ...]
    trimmed_pools: tuple[str, ...]
    excluded_staking: tuple[str, ...]
    vaults: Mapping[str, str]


@dataclass(frozen=True)
class EventInput:
    """An event input. `slot` is its position, counted separately for indexed and non-indexed inputs."""

    name: str
    input_type: str
    is_indexed: bool
    slot: int


@dataclass(frozen=True)
class EventLayout:
    """The ABI layout of the inputs in logs with a given event signature."""

    signature: str
    event_name: str
    inputs: Mapping[str, EventInput]

    @property
    def topic_words(self) -> int:
        """The number of indexed inputs."""
        return sum(field.is_indexed for field in self.inputs.values())

    @property
    def data_words(self) -> int:
        """The number of non-indexed inputs."""
        return len(self.inputs) - self.topic_words


def load_deployment(known_addresses: DataFrame) -> Deployment:
    """Load and validate the `known_addresses` table."""
    rows = _collect_settings_rows(known_addresses, KNOWN_ADDRESSES)

    def get_addresses(role: str) -> tuple[str, ...]:
        return tuple(sorted({row.address for row in rows if row.address_role == role}))

    def get_single_address(role: str) -> str:
        addresses = get_addresses(role)
        if len(addresses) != 1:
            raise SettingsError(
                f"known_addresses needs exactly one {role}, but has {len(addresses)}"
            )
        return addresses[0]

    vaults = {
        row.address: row.vault_address
        for row in rows
        if row.address_role == "staking_front"
    }
    if None in vaults.values():
        raise SettingsError("every staking_front needs a vault_address")
    return Deployment(
        hub_token=get_single_address("hub_token"),
        collectible_token=get_single_address("collectible_token"),
        v1_factory=get_single_address("v1_factory"),
        v2_factory=get_single_address("v2_factory"),
        routers=get_addresses("router"),
        trimmed_pools=get_addresses("trimmed_pool"),
        excluded_staking=get_addresses("excluded_staking"),
        vaults=vaults,
    )


def load_layouts(event_abis: DataFrame) -> list[EventLayout]:
    """Load event layouts from the `event_abis` table, sorted by signature."""
    layouts = []
    for row in _collect_settings_rows(event_abis, EVENT_ABIS):
        inputs: dict[str, EventInput] = {}
        for field in row.inputs:
            slot = sum(
                previous.is_indexed == field.is_indexed for previous in inputs.values()
            )
            inputs[field.input_name] = EventInput(
                field.input_name, field.input_type, field.is_indexed, slot
            )
        layouts.append(EventLayout(row.signature, row.event_name, inputs))
    return sorted(layouts, key=lambda layout: layout.signature)


def _collect_settings_rows(df: DataFrame, table: InputTable) -> list[Row]:
    rows = df.take(MAX_SETTINGS_ROWS + 1)
    if len(rows) > MAX_SETTINGS_ROWS:
        raise SettingsError(f"{table.name} has more than {MAX_SETTINGS_ROWS} rows")
    for column in table.required:
        if any(row[column] is None for row in rows):
            raise SettingsError(f"{table.name}.{column} is missing or null")
    return rows
