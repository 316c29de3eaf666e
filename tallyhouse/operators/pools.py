"""Extract the exchange's pools and the events they emit.

A v1 pool trades one token against the native coin and reports each trade.
A v2 pool trades two tokens and reports its reserves after each change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.amounts import ZERO_AMOUNT, to_amount
from tallyhouse.functions.sql import exprs, is_in, quote
from tallyhouse.functions.words import word_to_address, word_to_text
from tallyhouse.operators.decode import (
    LOG_POSITION_COLUMNS,
    decode_events,
    deduplicate_logs,
)
from tallyhouse.sources.settings import Deployment, EventLayout

# Per-event mapping from output column to event input.
CREATION_EVENTS = {
    "NewExchange": {"pool": "exchange", "token0": "token"},
    "PairCreated": {"pool": "pair", "token0": "token0", "token1": "token1"},
}
SYNC_EVENTS = {"Sync": {"reserve0": "reserve0", "reserve1": "reserve1"}}
TRADE_EVENTS = {
    "TokenPurchase": {"caller": "buyer", "eth": "eth_sold", "tokens": "tokens_bought"},
    "EthPurchase": {"caller": "buyer", "eth": "eth_bought", "tokens": "tokens_sold"},
    "AddLiquidity": {
        "caller": "provider",
        "eth": "eth_amount",
        "tokens": "token_amount",
    },
    "RemoveLiquidity": {
        "caller": "provider",
        "eth": "eth_amount",
        "tokens": "token_amount",
    },
}


def extract_pool_creations(
    logs: DataFrame, layouts: Sequence[EventLayout], deployment: Deployment
) -> DataFrame:
    """Extract pool creation events emitted by the factory of the matching version. A v1 pool has no token1."""
    v1_factory = deployment.v1_factory
    v2_factory = deployment.v2_factory
    return (
        decode_events(
            logs.filter(is_in("address", [v1_factory, v2_factory])),
            layouts,
            CREATION_EVENTS,
        )
        .filter(
            f"emitter = IF(event = 'NewExchange', {quote(v1_factory)}, {quote(v2_factory)})"
        )
        .selectExpr(
            f"{word_to_address('pool')} AS pool",
            *LOG_POSITION_COLUMNS,
            "IF(event = 'NewExchange', 1, 2) AS pool_version",
            f"{word_to_address('token0')} AS token0",
            f"{word_to_address('token1')} AS token1",
        )
    )


def first_announcements(announced: DataFrame) -> DataFrame:
    """Build the pool registry from each pool's earliest creation event in chain order, across both factories."""
    struct_fields = ", ".join(
        [*LOG_POSITION_COLUMNS, "pool_version", "token0", "token1"]
    )
    return (
        announced.groupBy("pool")
        .agg(*exprs(f"min(struct({struct_fields})) AS first"))
        .selectExpr("pool", "first.*")
    )


def v1_pools(registry: DataFrame) -> DataFrame:
    """Return the v1 pools and their tokens."""
    return registry.filter("pool_version = 1").selectExpr("pool", "token0 AS token")


def v2_pools(registry: DataFrame) -> DataFrame:
    """Return the v2 pools and their token pairs."""
    return registry.filter("pool_version = 2").selectExpr("pool", "token0", "token1")


def all_pools(v1: DataFrame, v2: DataFrame) -> DataFrame:
    """Union the v1 and v2 pools, using empty strings for the tokens of v1 pools."""
    return v2.unionByName(v1.selectExpr("pool", "'' AS token0", "'' AS token1"))


def listed_tokens(v1: DataFrame, v2: DataFrame) -> DataFrame:
    """Return each distinct token_address that a pool trades or issues as its shares."""
    return (
        v1.selectExpr("explode(array(pool, token)) AS token_address")
        .union(v2.selectExpr("explode(array(pool, token0, token1))"))
        .distinct()
    )


def protocol_contracts(pools: DataFrame, deployment: Deployment) -> DataFrame:
    """Return the exchange's own contracts: pools, routers and factories."""
    configured_addresses = sorted(
        {*deployment.routers, deployment.v1_factory, deployment.v2_factory}
    )
    configured_df = pools.sparkSession.sql(
        f"VALUES {', '.join(map(quote, configured_addresses))}"
    )
    return (
        pools.filter(f"NOT {is_in('pool', configured_addresses)}")
        .selectExpr("pool AS contract")
        .union(configured_df)
    )


def extract_sync_logs(logs: DataFrame, layouts: Sequence[EventLayout]) -> DataFrame:
    """Extract reserve snapshots from all emitters, renaming emitter to pool. Reserves remain raw ABI words."""
    return to_reserve_snapshots(decode_events(logs, layouts, SYNC_EVENTS))


def to_reserve_snapshots(decoded_events: DataFrame) -> DataFrame:
    """Project decoded sync events onto the output schema of `extract_sync_logs`."""
    return decoded_events.selectExpr(
        *LOG_POSITION_COLUMNS, "emitter AS pool", "reserve0", "reserve1"
    )


def v2_syncs(snapshots: DataFrame, pools: DataFrame, hub_token: str) -> DataFrame:
    """Return deduplicated snapshots of registered v2 pools, with reserves as lossless strings.

    hub_reserve is the hub token's reserve: 0 if the pool does not trade it, null if it is out of range.
    """
    return (
        deduplicate_logs(snapshots.join(pools, "pool"))
        .selectExpr(
            *LOG_POSITION_COLUMNS,
            "pool",
            "token0",
            "token1",
            f"{word_to_text('reserve0')} AS reserve0",
            f"{word_to_text('reserve1')} AS reserve1",
        )
        .selectExpr(
            "*",
            f"""CASE {quote(hub_token)} WHEN token0 THEN {to_amount("reserve0")}
                                        WHEN token1 THEN {to_amount("reserve1")}
                                        ELSE {ZERO_AMOUNT} END AS hub_reserve""",
        )
    )


def extract_trade_logs(logs: DataFrame, layouts: Sequence[EventLayout]) -> DataFrame:
    """Extract trade and liquidity events from all emitters, renaming emitter to pool. Inputs remain raw ABI words."""
    return decode_events(logs, layouts, TRADE_EVENTS).withColumnRenamed(
        "emitter", "pool"
    )


def v1_trades(trades: DataFrame, pools: DataFrame) -> DataFrame:
    """Return deduplicated trade and liquidity events of registered v1 pools, with amounts as lossless strings."""
    return deduplicate_logs(trades.join(pools, "pool")).selectExpr(
        *LOG_POSITION_COLUMNS,
        "transaction_hash",
        "pool",
        "token",
        "event",
        f"{word_to_address('caller')} AS caller",
        f"{word_to_text('eth')} AS eth",
        f"{word_to_text('tokens')} AS tokens",
    )


def select_v1_coin_trades(trades: DataFrame, pools: DataFrame) -> DataFrame:
    """Return `v1_trades` pruned to log position, pool, event and eth. Other columns are neither read nor shuffled."""
    pruned_trades = trades.select(*LOG_POSITION_COLUMNS, "pool", "event", "eth").join(
        pools, "pool", "left_semi"
    )
    return deduplicate_logs(pruned_trades).selectExpr(
        *LOG_POSITION_COLUMNS, "pool", "event", f"{word_to_text('eth')} AS eth"
    )
