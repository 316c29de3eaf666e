"""Value the liquidity in each pool, in base units of the hub token.

Only one side of a pool is valued: the coins of a v1 or hub pool, or the linking token of a
secondary pool, priced from that token's hub pools. A pool with zero share supply has zero value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions import wide
from tallyhouse.functions.amounts import UNITS_PER_COIN, ZERO_AMOUNT, ratio
from tallyhouse.functions.sql import exprs
from tallyhouse.functions.words import is_zero_address
from tallyhouse.operators.ledger import (
    DELTA_COLUMNS,
    LEDGER_ORDER,
    POSITION_KEY,
    build_closing_rows,
    max_ledger_timestamp,
)
from tallyhouse.operators.linking import (
    LINK_COLUMNS,
    non_hub_side_expr,
    pool_kind_expr,
    with_links,
)
from tallyhouse.operators.scan import RunningSum, with_running_aggregates
from tallyhouse.operators.skew import prepare_lookup, materialize_if_large

STATE_COLUMNS = (
    "share_supply",
    "hub_balance",
    "linking_balance",
    "secondary_tokens",
    "unit_price",
)

# Least significant bit of a value stored as a wide number. Values from 10^-9 to 10^58 are represented exactly.
VALUE_BIT = -52

# Deltas that a linked ledger row applies to its pool's balances and to its linking token's hub pool reserves.
_POOL_DELTA_EXPRS = {
    "supply": "supply_delta",
    "coins": "hub_delta",
    "tokens": "IF(kind = 'secondary', token_delta, 0)",
}
_QUOTE_DELTA_EXPRS = {
    "hub_reserve": "IF(kind = 'hub', hub_delta, 0)",
    "token_reserve": "IF(kind = 'hub', token_delta, 0)",
}
_POOL_KEY = ("pool", "token0", "token1")
_POOL_BLOCK_KEY = ("pool", *LINK_COLUMNS, "block_timestamp")


def price_expr(
    floor_coins: int,
    hub_reserve: str = "hub_reserve",
    token_reserve: str = "token_reserve",
) -> str:
    """Return SQL for the price in hub units per token unit, to nine decimals.

    The price is zero below the liquidity floor, because illiquid pools are easy to manipulate.
    """
    has_liquidity = (
        f"{hub_reserve} >= {floor_coins * UNITS_PER_COIN}BD AND {token_reserve} != 0"
    )
    return f"IF({has_liquidity}, {ratio(hub_reserve, token_reserve)}, CAST(0 AS DECIMAL(38,9)))"


def unit_price_expr(
    decimal_price: str = "price",
    hub_reserve: str = "hub_reserve",
    token_reserve: str = "token_reserve",
) -> str:
    """Return SQL for the price as a double, falling back to the reserve ratio if the decimal overflowed to null."""
    return f"coalesce(CAST({decimal_price} AS DOUBLE), try_divide(double({hub_reserve}), double({token_reserve})))"


def hub_value_expr(token_amount: str, unit_price: str = "unit_price") -> str:
    """Return SQL for a token amount in hub units. Uses a double because the exact product can have 67 digits."""
    return f"IF({token_amount} = 0, 0D, CAST({token_amount} AS DOUBLE) * {unit_price})"


POOL_VALUE = f"CAST(hub_balance AS DOUBLE) + {hub_value_expr('linking_balance')}"


def token_prices(deltas: DataFrame, hub_token: str, floor_coins: int) -> DataFrame:
    """Return each token's total hub pool reserves, price and unit_price after each block that updates those pools."""
    block_deltas = (
        deltas.filter(f"{pool_kind_expr(hub_token)} = 'hub'")
        .groupBy(*exprs(f"{non_hub_side_expr(hub_token)} AS token", "block_timestamp"))
        .agg(
            *exprs(
                "sum(hub_delta) AS coins",
                f"sum({non_hub_side_expr(hub_token, 'reserve0_delta', 'reserve1_delta')}) AS tokens",
            )
        )
    )
    reserves = with_running_aggregates(
        block_deltas,
        ["token"],
        ["block_timestamp"],
        hub_reserve=RunningSum("coins"),
        token_reserve=RunningSum("tokens"),
    )
    return reserves.selectExpr(
        "* EXCEPT (coins, tokens)", f"{price_expr(floor_coins)} AS price"
    ).selectExpr("*", f"{unit_price_expr()} AS unit_price")


def valued_ledger(
    ledger: DataFrame, links: DataFrame, hub_token: str, floor_coins: int
) -> DataFrame:
    """Return ledger and closing rows with their resulting state and secondary_value, the value of secondary_tokens.

    hub_change and earlier_secondary_value capture each row's effect, so downstream steps need no
    lookback. Closing rows all share one timestamp and get their pool's final state through a join.
    """
    ledger_columns = (*LEDGER_ORDER, *POSITION_KEY, "event", *DELTA_COLUMNS)
    output_columns = (
        *ledger_columns,
        *LINK_COLUMNS,
        *STATE_COLUMNS,
        "price",
        "secondary_value",
        "hub_change",
    )
    closing_rows = (
        build_closing_rows(ledger, max_ledger_timestamp(ledger))
        .join(compute_final_states(ledger, links, hub_token, floor_coins), "pool")
        .selectExpr(
            "*",
            *(
                f"{ZERO_AMOUNT} AS {column}"
                for column in (*DELTA_COLUMNS, "hub_change")
            ),
        )
    )
    return (
        _with_prices(_with_balances(with_links(ledger, links, hub_token)), floor_coins)
        .selectExpr(*output_columns, "earlier_secondary_value")
        .union(closing_rows.selectExpr(*output_columns, "secondary_value"))
    )


def compute_final_states(
    ledger: DataFrame, links: DataFrame, hub_token: str, floor_coins: int
) -> DataFrame:
    """Compute each pool's final state. Totals are order-independent, so a plain aggregation is enough."""
    pools = (
        with_links(_aggregate_pool_deltas(ledger), links, hub_token)
        .selectExpr(
            "*",
            *(
                f"{delta_expr} AS {name}"
                for name, delta_expr in (_POOL_DELTA_EXPRS | _QUOTE_DELTA_EXPRS).items()
            ),
        )
        .selectExpr(
            "*",
            f"{_zero_if_no_supply('coins')} AS hub_balance",
            f"{_zero_if_no_supply('tokens')} AS linking_balance",
        )
    )
    reserve_exprs = ("sum(hub_reserve)", "sum(token_reserve)")
    markets = pools.groupBy("market").agg(
        *exprs(
            "sum(linking_balance) AS secondary_tokens",
            f"{price_expr(floor_coins, *reserve_exprs)} AS price",
            f"{unit_price_expr(price_expr(floor_coins, *reserve_exprs), *reserve_exprs)} AS unit_price",
        )
    )
    return pools.join(prepare_lookup(markets), "market").selectExpr(
        "pool",
        *LINK_COLUMNS,
        "supply AS share_supply",
        "hub_balance",
        "linking_balance",
        "secondary_tokens",
        "price",
        "unit_price",
        f"{hub_value_expr('secondary_tokens')} AS secondary_value",
    )


def block_balances(ledger: DataFrame, links: DataFrame, hub_token: str) -> DataFrame:
    """Compute running balances after aggregating the ledger to one row per pool and block."""
    return _with_balances(
        materialize_if_large(
            with_links(
                _aggregate_pool_deltas(ledger, "block_timestamp"), links, hub_token
            )
        )
    )


def block_states(balances: DataFrame, floor_coins: int) -> DataFrame:
    """Derive *block states* from block balances: each pool's state after every block in which it has rows.

    hub_change and secondary_change (a wide number) are the block's changes to the total value.
    No time elapses within a block, so this table is the only valuation input that accrual needs.
    """
    return _with_secondary_change(_with_prices(balances, floor_coins)).selectExpr(
        *_POOL_BLOCK_KEY, "log_index", *STATE_COLUMNS, "hub_change", "secondary_change"
    )


def extract_block_states(valued_rows: DataFrame) -> DataFrame:
    """Derive the same result as `block_states` from an existing valued ledger."""
    return (
        _with_secondary_change(valued_rows.filter("event != 'End'"))
        .groupBy(*_POOL_BLOCK_KEY)
        .agg(
            *exprs(
                "max(log_index) AS log_index",
                *(
                    f"max_by({column}, 3 * log_index + leg) AS {column}"
                    for column in STATE_COLUMNS
                ),
                "sum(hub_change) AS hub_change",
                f"{wide.total('secondary_change')} AS secondary_change",
            )
        )
    )


def _aggregate_pool_deltas(ledger: DataFrame, *group_columns: str) -> DataFrame:
    """Sum the deltas into one ledger row per pool and combination of `group_columns`."""
    sum_exprs = (f"sum({column}) AS {column}" for column in DELTA_COLUMNS)
    return ledger.groupBy(*_POOL_KEY, *group_columns).agg(
        *exprs("max(log_index) AS log_index", "0 AS leg", "'' AS address", *sum_exprs)
    )


def _with_balances(linked_ledger: DataFrame) -> DataFrame:
    """Add running balances per pool and per linking token. `linked_ledger` must be cheap to read.

    Per pool: share_supply, hub_balance and linking_balance, plus hub_change and linking_change,
    the balance changes caused by the row's log. Per linking token: secondary_tokens, the sum of
    its pools' linking balances, plus hub_reserve and token_reserve, the reserves of its hub pools.

    A transfer's entire supply delta is recorded on its debit leg, so the per-token state never
    reflects a partial transfer. Only the debit row's share_supply is reset to its value between the legs.
    """

    def balance_change_expr(column: str) -> str:
        previous_balance = _zero_if_no_supply(
            f"{column} - {_POOL_DELTA_EXPRS[column]}", "supply - supply_delta"
        )
        return f"{_zero_if_no_supply(column)} - {previous_balance}"

    supply_after_debit = (
        f"supply - supply_delta - IF({is_zero_address('address')}, share_delta, 0)"
    )
    pool_balances = (
        with_running_aggregates(
            linked_ledger,
            ["pool"],
            LEDGER_ORDER,
            like=linked_ledger,
            **{
                name: RunningSum(delta_expr)
                for name, delta_expr in _POOL_DELTA_EXPRS.items()
            },
        )
        .selectExpr("*", f"IF(leg < 0, {supply_after_debit}, supply) AS share_supply")
        .selectExpr(
            f"* EXCEPT ({', '.join(_POOL_DELTA_EXPRS)})",
            f"{_zero_if_no_supply('coins', 'share_supply')} AS hub_balance",
            f"{_zero_if_no_supply('tokens', 'share_supply')} AS linking_balance",
            f"{balance_change_expr('coins')} AS hub_change",
            f"{balance_change_expr('tokens')} AS linking_change",
        )
    )
    reserve_sums = {
        name: RunningSum(delta_expr) for name, delta_expr in _QUOTE_DELTA_EXPRS.items()
    }
    return with_running_aggregates(
        pool_balances,
        ["market"],
        [*LEDGER_ORDER, "pool"],
        like=linked_ledger,
        secondary_tokens=RunningSum("linking_change"),
        **reserve_sums,
    )


def _with_prices(balances: DataFrame, floor_coins: int) -> DataFrame:
    previous_reserves = [
        f"{name} - {delta_expr}" for name, delta_expr in _QUOTE_DELTA_EXPRS.items()
    ]
    previous_price = unit_price_expr(
        price_expr(floor_coins, *previous_reserves), *previous_reserves
    )
    return balances.selectExpr("*", f"{price_expr(floor_coins)} AS price").selectExpr(
        "*",
        f"{unit_price_expr()} AS unit_price",
        f"{hub_value_expr('secondary_tokens', unit_price_expr())} AS secondary_value",
        f"{hub_value_expr('(secondary_tokens - linking_change)', previous_price)} AS earlier_secondary_value",
    )


def _with_secondary_change(valued_rows: DataFrame) -> DataFrame:
    """Add secondary_change as a wide number, so offsetting changes cancel without rounding error in the total."""
    return valued_rows.selectExpr(
        "*",
        f"{wide.split('secondary_value', VALUE_BIT)} AS after",
        f"{wide.split('earlier_secondary_value', VALUE_BIT)} AS before",
    ).selectExpr("*", f"{wide.subtract('after', 'before')} AS secondary_change")


def _zero_if_no_supply(balance: str, supply: str = "supply") -> str:
    return f"IF({supply} = 0, 0, {balance})"
