"""Distribute rewards through nested staking contracts to their final recipients."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from tallyhouse.functions.amounts import ZERO_AMOUNT
from tallyhouse.functions.sql import exprs
from tallyhouse.functions.times import END_OF_TIME
from tallyhouse.operators import staking
from tallyhouse.operators.ledger import TIME_ORDER
from tallyhouse.operators.scan import RunningSum, previous, with_running_aggregates
from tallyhouse.operators.skew import prepare_lookup, repartition_across_cores
from tallyhouse.sources.scratch import materialize

MAX_SPLIT_DEPTH = 10
# Long credit ranges are split into buckets of this size so that multiple tasks can explode them.
CREDIT_BUCKET_SIZE = 10_000


def distribute_staker_rewards(
    initial_credits: DataFrame, stakes: DataFrame, max_depth: int = MAX_SPLIT_DEPTH
) -> DataFrame:
    """Return (staker, reward) rows that sum to each staker's final reward.

    If a staker is itself a staking contract, its share is split again using the stakes as of the
    original credit. After `max_depth` splits the share stays with its current holder, so cycles terminate.

    Only contract-to-contract credits are tracked individually. Splitting is linear, so everything
    a contract received is then distributed to its non-contract stakers in a single pass.
    """
    contracts = staking.get_staking_contracts(stakes, "staker")
    credits_by_depth = []
    pending = materialize(initial_credits)
    for _ in range(max_depth):
        credits_by_depth.append(pending)
        pending = materialize(_split_credits_to_contracts(pending, stakes, contracts))
        if pending.isEmpty():
            break
    credits = staking.sum_credits(reduce(DataFrame.unionByName, credits_by_depth))
    return (
        staking.staker_rewards(credits, stakes)
        .join(contracts.selectExpr("staker", "true AS handed_on"), "staker", "left")
        .selectExpr("staker", "IF(handed_on, 0D, reward) AS reward")
        .union(pending.selectExpr("staking_contract", "earned"))
    )


def _split_credits_to_contracts(
    credits: DataFrame, stakes: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Split `credits` pro rata by one level and return the credits of stakers that are staking contracts.

    Each contract's credits get sequence numbers. A nonzero stake covers a range of these numbers,
    which is exploded and used as a join key, so the join produces one row per allocation.
    """
    is_splittable = "staker IS NULL AND total_stake != 0"
    events = staking.with_total_stake(credits, stakes)
    numbered_events = materialize(
        with_running_aggregates(
            events,
            ["staking_contract"],
            staking.SPLIT_ORDER,
            nth=RunningSum(f"bigint({is_splittable})"),
        )
    )
    stake_changes = numbered_events.join(contracts, "staker", "left_semi").select(
        *staking.STAKE_KEY, *TIME_ORDER, "stake_delta", "nth"
    )
    credit_counts = prepare_lookup(
        numbered_events.groupBy("staking_contract").agg(*exprs("max(nth) AS nth"))
    )
    sentinel_rows = (
        stake_changes.select(*staking.STAKE_KEY)
        .distinct()
        .join(credit_counts, "staking_contract")
    )
    stake_ranges = with_running_aggregates(
        stake_changes.union(
            sentinel_rows.selectExpr(
                *staking.STAKE_KEY, END_OF_TIME, "0L", ZERO_AMOUNT, "nth"
            )
        ),
        staking.STAKE_KEY,
        TIME_ORDER,
        like=stakes,
        stake=RunningSum("stake_delta", inclusive=False),
        since=previous("nth"),
    ).filter("stake != 0 AND nth > since")
    buckets = stake_ranges.selectExpr(
        "*", f"explode(sequence(since + 1, nth, {CREDIT_BUCKET_SIZE})) AS first"
    )
    allocations = (
        repartition_across_cores(buckets, *staking.STAKE_KEY, "first")
        .selectExpr(
            *staking.STAKE_KEY,
            "stake",
            f"explode(sequence(first, least(nth, first + {CREDIT_BUCKET_SIZE - 1}))) AS nth",
        )
        .join(
            numbered_events.filter(is_splittable).drop("staker"),
            ["staking_contract", "nth"],
        )
        .selectExpr(
            "staker AS staking_contract",
            *TIME_ORDER,
            "earned * CAST(stake AS DOUBLE) / CAST(total_stake AS DOUBLE) AS earned",
        )
    )
    return staking.sum_credits(allocations)
