"""Attribute the holdings and rewards of contracts to their beneficial owners."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.amounts import ZERO_AMOUNT
from tallyhouse.functions.sql import exprs
from tallyhouse.functions.words import is_zero_address
from tallyhouse.operators import staking
from tallyhouse.operators.accrual import reward_sum
from tallyhouse.operators.ledger import POSITION_KEY, TIME_ORDER
from tallyhouse.operators.scan import RunningSum, with_running_aggregates
from tallyhouse.operators.skew import prepare_lookup
from tallyhouse.operators.users import filter_external_addresses
from tallyhouse.sources.scratch import materialize

_DEPOSIT_KEY = ("custodian", "pool", "depositor")


def find_custodians(
    traces: DataFrame,
    share_transfers: DataFrame,
    stakes: DataFrame,
    contracts: DataFrame,
) -> DataFrame:
    """Return the `address` of each deployed non-protocol contract with pool share transfers but no stake events."""
    deployed_contracts = traces.filter(
        "trace_type = 'create' AND status = 1"
    ).selectExpr("to_address AS address")
    holders = (
        share_transfers.filter(f"NOT {is_zero_address('address')}")
        .select("address")
        .distinct()
    )
    non_staking_holders = holders.join(
        staking.get_staking_contracts(stakes), "address", "left_anti"
    )
    return filter_external_addresses(non_staking_holders, "address", contracts).join(
        deployed_contracts, "address", "left_semi"
    )


def depositor_rewards(
    share_transfers: DataFrame, credits: DataFrame, custodians: DataFrame
) -> DataFrame:
    """Return the reward and final_deposit of each address that transferred pool shares to or from a custodian.

    Each custodian credit is allocated pro rata to the positive deposit balances before its block, or
    stays with the custodian if there are none. Positive balances are modeled as stakes, so the
    allocation uses a reward index and avoids joining each credit to its depositors.
    """
    custodians = materialize(custodians)
    custodian_legs = share_transfers.join(
        custodians, "address", "left_semi"
    ).withColumnRenamed("address", "custodian")
    counterparty_legs = share_transfers.selectExpr(
        *TIME_ORDER, "-leg AS leg", "address AS other"
    )
    deposit_deltas = materialize(
        custodian_legs.join(counterparty_legs, [*TIME_ORDER, "leg"])
        .selectExpr(
            "*", f"IF({is_zero_address('other')}, custodian, other) AS depositor"
        )
        .groupBy(*_DEPOSIT_KEY, "block_timestamp")
        .agg(*exprs("sum(share_delta) AS net"))
    )
    # Credits and deposit deltas in the same block share a sort key, and credits sort first on ties.
    key_exprs = (
        "struct(custodian, pool) AS staking_contract",
        "block_timestamp",
        "0L AS log_index",
    )
    stakes = materialize(
        with_running_aggregates(
            deposit_deltas,
            _DEPOSIT_KEY,
            ["block_timestamp"],
            like=deposit_deltas,
            deposit=RunningSum("net"),
        ).selectExpr(
            *key_exprs,
            "depositor AS staker",
            "greatest(deposit, 0) - greatest(deposit - net, 0) AS stake_delta",
        )
    )
    custodian_credits = credits.filter("earned != 0").join(
        custodians, "address", "left_semi"
    )
    block_credits = materialize(
        staking.sum_credits(
            custodian_credits.withColumnRenamed("address", "custodian").selectExpr(
                *key_exprs, "earned"
            )
        )
    )
    unallocated_credits = staking.with_total_stake(block_credits, stakes).filter(
        "staker IS NULL AND total_stake = 0"
    )
    return (
        deposit_deltas.selectExpr(*_DEPOSIT_KEY, "0D AS reward", "net")
        .union(
            deposit_deltas.selectExpr(
                "custodian", "pool", "custodian", "0D", ZERO_AMOUNT
            )
        )
        .union(
            staking.staker_rewards(block_credits, stakes).selectExpr(
                "staking_contract.*", "staker", "reward", ZERO_AMOUNT
            )
        )
        .union(
            unallocated_credits.selectExpr(
                "staking_contract.*",
                "staking_contract.custodian",
                "earned",
                ZERO_AMOUNT,
            )
        )
        .groupBy(*_DEPOSIT_KEY)
        .agg(*exprs(f"{reward_sum('reward')} AS reward", "sum(net) AS final_deposit"))
    )


def underlying_holdings(
    balances: DataFrame,
    pool_tokens: DataFrame,
    share_legs: DataFrame,
    stakes: DataFrame,
) -> DataFrame:
    """Return holdings per address and token: `direct`, `pooled` (via pool shares) and `staked` (via stakes).

    A pool's balance of a token in `pool_tokens` (token_address, address) is allocated pro rata to its
    holders, and a staking contract's allocation is in turn allocated to its stakers. A contract retains
    the amount if its shares or stakes sum to zero, so totals are preserved.
    """
    holder_fractions = _compute_ownership_fractions(
        share_legs.filter(f"NOT {is_zero_address('address')}").select(
            *POSITION_KEY, "share_delta"
        )
    )
    staker_fractions = _compute_ownership_fractions(
        stakes.select(*staking.STAKE_KEY, "stake_delta")
    )
    allocatable_tokens = pool_tokens.distinct().join(
        prepare_lookup(holder_fractions.select("address").distinct()),
        "address",
        "left_semi",
    )
    flagged_balances = materialize(
        balances.join(
            allocatable_tokens.selectExpr("*", "true AS is_split"),
            ["token_address", "address"],
            "left",
        ).selectExpr(
            "token_address", "address", "CAST(balance AS DOUBLE) AS amount", "is_split"
        )
    )
    holder_allocations = materialize(
        _allocate_pro_rata(flagged_balances.filter("is_split"), holder_fractions)
    )
    unstaked_allocations = holder_allocations.join(
        prepare_lookup(staker_fractions.select("address").distinct()),
        "address",
        "left_anti",
    )
    return (
        flagged_balances.filter("is_split IS NULL")
        .selectExpr(
            "token_address",
            "address",
            "amount AS direct",
            "0D AS pooled",
            "0D AS staked",
        )
        .union(
            unstaked_allocations.selectExpr(
                "token_address", "address", "0D", "amount", "0D"
            )
        )
        .union(
            _allocate_pro_rata(holder_allocations, staker_fractions).selectExpr(
                "token_address", "address", "0D", "0D", "amount"
            )
        )
        .groupBy("token_address", "address")
        .agg(
            *exprs(
                *(
                    f"sum({column}) AS {column}"
                    for column in ("direct", "pooled", "staked")
                )
            )
        )
    )


def _compute_ownership_fractions(deltas: DataFrame) -> DataFrame:
    """Compute each owner's `fraction` of the contract at `address` from (contract, owner, unit delta) rows."""
    owner_balances = materialize(
        deltas.toDF("address", "owner", "units")
        .groupBy("address", "owner")
        .agg(*exprs("sum(units) AS units"))
        .filter("units != 0")
    )
    totals = prepare_lookup(
        owner_balances.groupBy("address")
        .agg(*exprs("sum(units) AS total"))
        .filter("total != 0")
    )
    return materialize(
        owner_balances.join(totals, "address").selectExpr(
            "address", "owner", "double(units) / double(total) AS fraction"
        )
    )


def _allocate_pro_rata(amounts: DataFrame, fractions: DataFrame) -> DataFrame:
    return (
        amounts.join(fractions, "address")
        .selectExpr("token_address", "owner AS address", "amount * fraction AS amount")
        .groupBy("token_address", "address")
        .agg(*exprs("sum(amount) AS amount"))
    )
