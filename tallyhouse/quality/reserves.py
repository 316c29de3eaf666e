"""Reconciliation of reported pool reserves against balances derived from token transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions import amounts
from tallyhouse.functions.sql import exprs
from tallyhouse.operators.balances import PART_COLUMNS, with_exact_text
from tallyhouse.operators.decode import LOG_POSITION_COLUMNS, deduplicate_logs
from tallyhouse.operators.scan import RunningSum, with_running_aggregates
from tallyhouse.operators.transfers import (
    IS_VALID_TRANSFER,
    TRANSFER_ADDRESS_COLUMNS,
    to_double_entry,
)
from tallyhouse.sources.schemas import CHAIN_ORDER
from tallyhouse.sources.scratch import materialize

_POOL_SIDE_KEY = ("pool", "side", "token")


def reserve_mismatches(
    syncs: DataFrame, pools: DataFrame, transfers: DataFrame
) -> DataFrame:
    """Compare each reserve snapshot with the running balance from earlier transfers, and summarize per pool side.

    Amounts of any size are compared exactly. A pool is `trusted` if neither side has a mismatch.
    """
    pool_sides = materialize(
        pools.selectExpr("pool", "posexplode(array(token0, token1)) AS (side, token)")
    )
    legs = to_double_entry(
        transfers.filter(IS_VALID_TRANSFER).select(
            *LOG_POSITION_COLUMNS, *TRANSFER_ADDRESS_COLUMNS, "value"
        )
    )
    pool_legs = deduplicate_logs(
        legs.join(pool_sides, *exprs("address = pool AND token_address = token"))
    )
    signed_flow_exprs = (
        f"leg * {part} AS {name}_flow"
        for name, part in zip(PART_COLUMNS, amounts.split_into_parts("value"))
    )
    flows = pool_legs.selectExpr(
        *_POOL_SIDE_KEY, *LOG_POSITION_COLUMNS, "leg", *signed_flow_exprs
    )
    snapshots = syncs.selectExpr(
        "pool",
        *LOG_POSITION_COLUMNS,
        "stack(2, 0, token0, reserve0, 1, token1, reserve1) AS (side, token, reserve)",
    )
    events = materialize(snapshots.unionByName(flows, allowMissingColumns=True))
    balance_aggs = {
        name: RunningSum(f"coalesce({name}_flow, 0)") for name in PART_COLUMNS
    }
    gap_exprs = {
        f"{name}_gap": f"{part} - {name}"
        for name, part in zip(PART_COLUMNS, amounts.split_into_parts("reserve"))
    }
    comparisons = (
        with_running_aggregates(
            events, _POOL_SIDE_KEY, [*CHAIN_ORDER, "leg"], like=events, **balance_aggs
        )
        .filter("reserve IS NOT NULL")
        .selectExpr(
            *_POOL_SIDE_KEY,
            *LOG_POSITION_COLUMNS,
            "reserve",
            *PART_COLUMNS,
            *(f"{gap} AS {name}" for name, gap in gap_exprs.items()),
        )
    )
    summaries = (
        with_exact_text(comparisons, list(gap_exprs), "gap")
        .selectExpr("*", "replace(gap, '-') AS size")
        .groupBy(*_POOL_SIDE_KEY)
        .agg(
            *exprs(
                "count(*) AS syncs",
                "count_if(size != '0') AS mismatches",
                "count_if(size != '0' AND size = gap) AS unbacked",
                "min(block_timestamp) FILTER (WHERE size != '0') AS first_mismatch",
                "max(struct(length(size), size)).size AS largest_gap",
                f"max(struct({', '.join(CHAIN_ORDER)}, reserve AS last_reserve, {', '.join(PART_COLUMNS)})) AS last",
            )
        )
        .selectExpr(
            "* EXCEPT (last)",
            "last.last_reserve",
            *(f"last.{name}" for name in PART_COLUMNS),
        )
    )
    return with_exact_text(summaries, PART_COLUMNS, "last_balance").selectExpr(
        "*", "sum(mismatches) OVER (PARTITION BY pool) = 0 AS trusted"
    )
