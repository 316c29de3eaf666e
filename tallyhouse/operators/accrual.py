"""Allocate one reward unit per second pro rata: to pools by value, then to holders by shares.

Crediting every position in every block would be quadratic. Instead, each level has a *reward index*:
the reward for holding one unit from a given time until the horizon (the last ledger timestamp). A holding
earns its size times the decrease in the index over the holding period, so only its own rows need to be read.

    coin index    per hub unit of liquidity     from the total value of all pools
    token index   per unit of a linking token   from the coin index and the token's price
    share index   per share of a pool           from one of those and the pool's balance and supply

Indexes are high-precision `wide` numbers, accumulated backward from the horizon, where they are all zero.
`block_states` is always a materialized table of block states produced by the valuation step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions import wide
from tallyhouse.functions.amounts import UNITS_PER_COIN, ZERO_AMOUNT
from tallyhouse.functions.sql import double, exprs
from tallyhouse.functions.times import seconds_between
from tallyhouse.functions.words import is_zero_address
from tallyhouse.operators.ledger import (
    CLOSING_LOG_INDEX,
    LEDGER_ORDER,
    POSITION_KEY,
    TIME_ORDER,
    build_closing_rows,
    max_ledger_timestamp,
)
from tallyhouse.operators.scan import (
    RunningAggregate,
    RunningSum,
    RunningWideSum,
    previous,
    with_running_aggregates,
)
from tallyhouse.operators.skew import is_small
from tallyhouse.sources.scratch import materialize

# Least significant bit of an index: far below one second's reward per unit at the maximum value.
INDEX_LOWEST_BIT = -224
# Least significant bit of a reward sum, which makes it exact from 10^-56 to 10^18 reward units.
REWARD_LOWEST_BIT = -188

_BLOCK_ORDER = ("block_timestamp",)


def reward_per_unit(reward: str, units: str) -> str:
    """Return a SQL expression for `reward / units`, or zero if there are no units."""
    return f"IF({units} = 0, 0D, {reward} / CAST({units} AS DOUBLE))"


def reward_index_fold(unit_yield: str, inclusive: bool = True) -> RunningWideSum:
    """Return the running aggregate that accumulates per-unit yields into a reward index in a backward scan."""
    return RunningWideSum(wide.split(unit_yield, INDEX_LOWEST_BIT), inclusive)


def reward_sum(reward: str) -> str:
    """Return an exact sum expression for rewards, which keeps payouts and the published Merkle root deterministic."""
    return wide.exact_sum(reward, REWARD_LOWEST_BIT)


def settle_balance_changes(
    changes: DataFrame,
    holder_cols: Sequence[str],
    order_cols: Sequence[str],
    like: DataFrame,
) -> DataFrame:
    """Add each holder's running balance and reward earned since its previous change, from delta and unit_index."""
    balances = with_running_aggregates(
        changes,
        holder_cols,
        order_cols,
        like=like,
        balance=RunningSum("delta"),
        since=previous("block_timestamp"),
        earlier_index=previous("unit_index"),
    )
    earned_expr = f"CAST(balance - delta AS DOUBLE) * {wide.subtract_to_double('earlier_index', 'unit_index')}"
    # A negative balance that earns nothing yields -0.0; adding zero normalizes it to 0.0.
    return balances.selectExpr("*", f"coalesce({earned_expr}, 0D) + 0D AS earned")


def build_value_timeline(block_states: DataFrame) -> DataFrame:
    """Return one row per block with the total_value of all pools after that block.

    Each row also describes the interval since the previous block: its length in seconds (`granted`),
    the total value during it (`earlier_value`) and the reward per hub unit (`coin_yield`).
    """
    changes = block_states.groupBy("block_timestamp").agg(
        *exprs(
            "sum(hub_change) AS hub_change",
            f"{wide.total('secondary_change')} AS secondary_change",
        )
    )
    totals = with_running_aggregates(
        changes,
        [],
        _BLOCK_ORDER,
        like=block_states,
        hub_total=RunningSum("hub_change"),
        secondary_total=RunningWideSum("secondary_change"),
        started=previous("block_timestamp"),
    )
    previous_secondary_expr = wide.subtract_to_double(
        "secondary_total", "secondary_change"
    )
    return totals.selectExpr(
        "block_timestamp",
        f"CAST(hub_total AS DOUBLE) + {wide.to_double('secondary_total')} AS total_value",
        f"CAST(hub_total - hub_change AS DOUBLE) + {previous_secondary_expr} AS earlier_value",
        f"coalesce({seconds_between('started', 'block_timestamp')}, 0) AS granted",
    ).selectExpr("*", f"{reward_per_unit('granted', 'earlier_value')} AS coin_yield")


def reward_rate(block_states: DataFrame) -> DataFrame:
    """Return the value timeline with reward_per_coin, the cumulative reward per coin of liquidity."""
    per_coin_sum = RunningSum(f"coin_yield * {double(UNITS_PER_COIN)}")
    rates = with_running_aggregates(
        build_value_timeline(block_states),
        [],
        _BLOCK_ORDER,
        like=block_states,
        reward_per_coin=per_coin_sum,
    )
    return rates.selectExpr(
        "block_timestamp", "total_value", "granted", "reward_per_coin"
    )


def with_coin_index(block_states: DataFrame) -> DataFrame:
    """Add coin_index and token_yield, the reward per linking token unit until the market's next row."""
    yields = build_value_timeline(block_states).selectExpr(
        "block_timestamp", "coin_yield"
    )
    index = with_running_aggregates(
        yields,
        [],
        _BLOCK_ORDER,
        backward=True,
        like=block_states,
        coin_index=reward_index_fold("coin_yield", inclusive=False),
    )
    # The timeline has no more rows than `block_states`. Broadcast a small one, or Spark may run the join in its single partition.
    index = index.hint("broadcast") if is_small(block_states) else materialize(index)
    indexed_states = block_states.drop("hub_change", "secondary_change").join(
        index.drop("coin_yield"), "block_timestamp"
    )
    return _scan_backward_by_market(
        indexed_states, block_states, next_index=previous("coin_index")
    ).selectExpr(
        "* EXCEPT (next_index)",
        f"unit_price * {wide.subtract_to_double('coin_index', 'next_index')} AS token_yield",
    )


def linking_token_rewards(block_states: DataFrame) -> DataFrame:
    """Compute secondary pool rewards by linking token, in total and per whole token held in those pools."""
    return (
        with_coin_index(block_states)
        .filter("kind != 'v1'")
        .groupBy("linking_token", "pool", "kind")
        .agg(
            *exprs(
                "sum(CAST(secondary_tokens AS DOUBLE) * token_yield) AS reward",
                "sum(IF(secondary_tokens = 0, 0D, token_yield)) AS token_yield",
            )
        )
        .groupBy("linking_token")
        .agg(
            *exprs(
                "count_if(kind = 'secondary') AS secondary_pools",
                "sum(reward) AS reward",
                f"sum(token_yield) * {double(UNITS_PER_COIN)} AS reward_per_token",
            )
        )
        .filter("secondary_pools > 0")
    )


def compute_pool_earnings(block_states: DataFrame) -> DataFrame:
    """Compute `earned` for each block state: the pool's reward until its next block or the horizon."""
    passthrough_cols = ("market", "pool", "kind", "block_timestamp", "share_supply")
    holdings = _scan_backward_by_market(
        with_coin_index(block_states),
        block_states,
        token_index=reward_index_fold("token_yield"),
    ).selectExpr(
        *passthrough_cols,
        "IF(kind = 'secondary', linking_balance, hub_balance) AS held",
        "IF(kind = 'secondary', token_index, coin_index) AS unit_index",
    )
    return _scan_backward_by_pool(
        holdings, block_states, next_index=previous("unit_index")
    ).selectExpr(
        *passthrough_cols,
        f"CAST(held AS DOUBLE) * {wide.subtract_to_double('unit_index', 'next_index')} AS earned",
    )


def pool_rewards(block_states: DataFrame) -> DataFrame:
    """Return each pool's kind and total reward."""
    return (
        compute_pool_earnings(block_states)
        .groupBy("market", "pool", "kind")
        .agg(*exprs("sum(earned) AS reward"))
        .drop("market")
    )


def compute_share_indexes(block_states: DataFrame) -> DataFrame:
    """Compute unit_index for each pool and block: the reward for holding one share until the horizon."""
    yields = compute_pool_earnings(block_states).selectExpr(
        "market",
        "pool",
        "block_timestamp",
        f"{reward_per_unit('earned', 'share_supply')} AS share_yield",
    )
    return _scan_backward_by_pool(
        yields, block_states, unit_index=reward_index_fold("share_yield")
    )


def share_reward_index(valued_ledger: DataFrame, block_states: DataFrame) -> DataFrame:
    """Return each ledger row with the pool's reward since its previous row and the cumulative reward per 10^18 shares.

    Auditors can recompute any credit as the position's previous balance times the increase in reward_per_share.
    """
    # Earnings after a block are added to the scan as a synthetic row that sorts last within that block.
    intervals = compute_pool_earnings(block_states).selectExpr(
        "pool",
        "block_timestamp",
        f"{CLOSING_LOG_INDEX + 1}L AS log_index",
        "earned",
        f"{reward_per_unit('earned', 'share_supply')} AS share_yield",
    )
    ledger_rows = valued_ledger.selectExpr(*LEDGER_ORDER, *POSITION_KEY, "share_supply")
    indexed_rows = with_running_aggregates(
        ledger_rows.unionByName(intervals, allowMissingColumns=True),
        ["pool"],
        [*LEDGER_ORDER, "address"],
        like=valued_ledger,
        pool_earned=previous("coalesce(earned, 0D)"),
        per_share=reward_index_fold("share_yield"),
    )
    return indexed_rows.filter("earned IS NULL").selectExpr(
        *ledger_rows.columns,
        "coalesce(pool_earned, 0D) + 0D AS pool_earned",
        f"{wide.to_double('per_share')} * {double(UNITS_PER_COIN)} + 0D AS reward_per_share",
    )


def settle_positions(
    share_changes: DataFrame,
    block_states: DataFrame,
    share_indexes: DataFrame | None = None,
) -> DataFrame:
    """Settle each position at every share balance change and in a closing row at the horizon.

    `share_changes` are ledger rows with an address. Each must match a row of `block_states` on pool and block.
    Pass `share_indexes` to reuse indexes already computed from `block_states`.
    """
    share_indexes = (
        compute_share_indexes(block_states) if share_indexes is None else share_indexes
    )
    key_cols = (*LEDGER_ORDER, *POSITION_KEY)
    indexed_changes = (
        share_changes.selectExpr(*key_cols, "share_delta")
        .join(share_indexes, ["pool", "block_timestamp"])
        .selectExpr(*key_cols, "share_delta AS delta", "unit_index")
        .union(
            build_closing_rows(
                share_changes, max_ledger_timestamp(block_states)
            ).selectExpr(*key_cols, ZERO_AMOUNT, wide.ZERO)
        )
    )
    return settle_balance_changes(
        indexed_changes, POSITION_KEY, LEDGER_ORDER, like=share_changes
    )


def position_credits(
    share_changes: DataFrame,
    block_states: DataFrame,
    share_indexes: DataFrame | None = None,
) -> DataFrame:
    """Return the share_balance and reward since the position's previous row, for each share change and closing row.

    The zero address, whose balance is the negated share supply, earns nothing.
    """
    return settle_positions(share_changes, block_states, share_indexes).selectExpr(
        *LEDGER_ORDER,
        *POSITION_KEY,
        "balance AS share_balance",
        f"IF({is_zero_address('address')}, 0D, earned) AS earned",
    )


def position_rewards(credits: DataFrame) -> DataFrame:
    """Return each position's total reward, with final_shares from its closing row (the only row with leg 0)."""
    return credits.groupBy(*POSITION_KEY).agg(
        *exprs(
            f"{reward_sum('earned')} AS reward",
            "max(share_balance) FILTER (WHERE leg = 0) AS final_shares",
        )
    )


def _scan_backward_by_market(
    df: DataFrame, block_states: DataFrame, **aggregates: RunningAggregate
) -> DataFrame:
    return with_running_aggregates(
        df,
        ["market"],
        [*TIME_ORDER, "pool"],
        backward=True,
        like=block_states,
        **aggregates,
    )


def _scan_backward_by_pool(
    df: DataFrame, block_states: DataFrame, **aggregates: RunningAggregate
) -> DataFrame:
    """Scan each pool backward. A pool belongs to one market, and including it in the partition key avoids a shuffle."""
    return with_running_aggregates(
        df,
        ["market", "pool"],
        _BLOCK_ORDER,
        backward=True,
        like=block_states,
        **aggregates,
    )
