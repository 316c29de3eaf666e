"""Fairness checks for unintended effects of the reward rules and the addresses and pools affected."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions import wide
from tallyhouse.functions.sql import exprs
from tallyhouse.functions.times import seconds_between
from tallyhouse.functions.words import is_zero_address
from tallyhouse.operators import accrual, staking
from tallyhouse.operators.ledger import TIME_ORDER
from tallyhouse.operators.scan import RunningWideSum, previous, with_running_aggregates
from tallyhouse.sources.scratch import materialize


def idle_grantees(
    providers: DataFrame,
    users: DataFrame,
    holding_periods: DataFrame,
    stakes: DataFrame,
) -> DataFrame:
    """Return user grant recipients with no protocol interactions, no share holding time and no earnings.

    Appearing in a share transfer or a stake event is enough to qualify, and anyone can include any
    number of addresses in those at no cost. `named_in` is 'stake' for stakers and 'transfer' otherwise.
    """
    return (
        providers.filter("earnings = 0")
        .join(
            users.union(holding_periods.selectExpr("address")).distinct(),
            "address",
            "left_anti",
        )
        .join(
            stakes.selectExpr("staker AS address", "'stake' AS named_in").distinct(),
            "address",
            "left",
        )
        .selectExpr("address", "coalesce(named_in, 'transfer') AS named_in")
    )


def unrewarded_pools(
    rewards: DataFrame,
    holding_periods: DataFrame,
    block_states: DataFrame,
    overflowing_pools: DataFrame,
) -> DataFrame:
    """Return pools that had holders but earned no reward, with holder statistics and the cause.

    `cause` is 'overflow' if the reserves were too large to value, 'no_reserve' if the linking token
    balance was always zero, and 'no_price' for a secondary pool whose linking token was unpriced at the time.
    """
    holder_stats = holding_periods.groupBy("pool").agg(
        *exprs(
            "count(DISTINCT address) AS holders", "sum(held_seconds) AS held_seconds"
        )
    )
    reserve_flags = block_states.groupBy("pool").agg(
        *exprs("any(linking_balance != 0) AS had_tokens")
    )
    return (
        rewards.filter("reward = 0")
        .join(holder_stats, "pool")
        .join(reserve_flags, "pool")
        .join(overflowing_pools, "pool", "left")
        .selectExpr(
            "pool",
            "kind",
            """CASE WHEN overflow_syncs > 0 THEN 'overflow'
                    WHEN had_tokens THEN 'no_price'
                    ELSE 'no_reserve' END AS cause""",
            "holders",
            "held_seconds",
        )
    )


def timed_staker_rewards(
    share_moves: DataFrame, block_states: DataFrame, stakes: DataFrame
) -> DataFrame:
    """Return each staker's actual reward and a `timed_reward` that prorates each credit over its accrual period.

    A contract's earnings are allocated only when its shares move, using the stakes at that moment,
    so a stake logged just beforehand receives rewards that accrued before it existed. Spreading each
    credit evenly over its accrual period, using the stakes active in each second, removes that effect.
    """
    contract_moves = share_moves.join(
        staking.get_staking_contracts(stakes), "address", "left_semi"
    )
    settled_positions = accrual.settle_positions(contract_moves, block_states)
    credits = materialize(
        settled_positions.filter(
            f"earned != 0 AND NOT {is_zero_address('address')}"
        ).selectExpr("address AS staking_contract", *TIME_ORDER, "since", "earned")
    )
    actual_rewards = staking.staker_rewards(staking.sum_credits(credits), stakes)
    prorated_rewards = staking.staker_rewards(_prorate_credits(credits, stakes), stakes)
    return actual_rewards.drop("final_stake").join(
        prorated_rewards.selectExpr(*staking.STAKE_KEY, "reward AS timed_reward"),
        [*staking.STAKE_KEY],
    )


def _prorate_credits(credits: DataFrame, stakes: DataFrame) -> DataFrame:
    """Split credits into prorated amounts, one at the start of each block where the accrual rate or a stake changes."""
    rate_expr = f"earned / {seconds_between('since', 'block_timestamp')}"
    rate_deltas = (
        credits.selectExpr(
            "staking_contract",
            f"stack(2, since, {rate_expr}, block_timestamp, -{rate_expr}) AS (moment, change)",
        )
        .union(stakes.selectExpr("staking_contract", "block_timestamp", "0D"))
        .selectExpr(
            "staking_contract",
            "moment",
            f"{wide.split('change', accrual.REWARD_LOWEST_BIT)} AS change",
        )
        .groupBy("staking_contract", "moment")
        .agg(*exprs(f"{wide.total('change')} AS change"))
    )
    rates = with_running_aggregates(
        rate_deltas,
        ["staking_contract"],
        ["moment"],
        rate=RunningWideSum("change", inclusive=False),
        since=previous("moment"),
    )
    return rates.filter("since IS NOT NULL").selectExpr(
        "staking_contract",
        "moment AS block_timestamp",
        "-1L AS log_index",
        f"{wide.to_double('rate')} * {seconds_between('since', 'moment')} AS earned",
    )
