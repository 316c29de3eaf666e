"""Attribute the rewards of staking contracts to the stakers whose pool shares they hold."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions import wide
from tallyhouse.functions.amounts import ZERO_AMOUNT
from tallyhouse.functions.sql import exprs, is_in, quote, case_when
from tallyhouse.functions.times import END_OF_TIME
from tallyhouse.functions.words import word_to_address, word_to_amount
from tallyhouse.operators.accrual import (
    reward_index_fold,
    reward_per_unit,
    reward_sum,
    settle_balance_changes,
)
from tallyhouse.operators.decode import LOG_POSITION_COLUMNS, deduplicate_logs
from tallyhouse.operators.ledger import TIME_ORDER
from tallyhouse.operators.scan import RunningSum, with_running_aggregates
from tallyhouse.operators.skew import prepare_lookup
from tallyhouse.sources.settings import Deployment

STAKE_KEY = ("staking_contract", "staker")

# A staking contract emits PLAIN_EVENTS itself. A front contract emits FRONT_EVENTS on behalf of its vault.
PLAIN_EVENTS = ("Staked", "Withdrawn")
FRONT_EVENTS = ("FrontStaked", "FrontUnstaked")
DEPOSIT_EVENTS = ("Staked", "FrontStaked")
STAKE_INPUTS = {"staker": "user", "amount": "amount"}
STAKE_EVENTS = dict.fromkeys(PLAIN_EVENTS + FRONT_EVENTS, STAKE_INPUTS)

# A credit has a null staker, so it sorts before a stake event at the same log position.
SPLIT_ORDER = (*TIME_ORDER, "staker")


def stake_events(
    decoded_events: DataFrame, share_legs: DataFrame, deployment: Deployment
) -> DataFrame:
    """Convert logs decoded as `STAKE_EVENTS` to deduplicated deposits and withdrawals with a signed stake_delta.

    Many unrelated contracts emit `PLAIN_EVENTS`, so these are kept only if the emitter
    appears in `share_legs` and is not excluded. Events with out-of-range amounts are dropped.
    """
    is_front_event = is_in("event", FRONT_EVENTS)
    vault_expr = case_when(
        "emitter", {front: quote(vault) for front, vault in deployment.vaults.items()}
    )
    holders = prepare_lookup(
        share_legs.selectExpr("address AS emitter", "true AS holds_shares").distinct()
    )
    return (
        deduplicate_logs(decoded_events.drop("transaction_hash"))
        .join(holders, "emitter", "left")
        .filter(
            f"""IF({is_front_event},
                   {is_in("emitter", deployment.vaults)},
                   holds_shares AND NOT {is_in("emitter", deployment.excluded_staking)})"""
        )
        .selectExpr(
            *LOG_POSITION_COLUMNS,
            "event",
            f"IF({is_front_event}, {vault_expr}, emitter) AS staking_contract",
            f"{word_to_address('staker')} AS staker",
            f"IF({is_in('event', DEPOSIT_EVENTS)}, 1, -1) * {word_to_amount('amount')} AS stake_delta",
        )
        .filter("stake_delta IS NOT NULL")
    )


def get_staking_contracts(
    stakes: DataFrame, output_column: str = "address"
) -> DataFrame:
    """Return the distinct contracts that have stake events, aliased as `output_column`."""
    return prepare_lookup(
        stakes.selectExpr(f"staking_contract AS {output_column}").distinct()
    )


def stake_balances(stakes: DataFrame) -> DataFrame:
    """Compute the staker's balance, the contract's total stake and the staker's share after each stake event."""
    totals = with_running_aggregates(
        stakes,
        ["staking_contract"],
        TIME_ORDER,
        like=stakes,
        total_stake=RunningSum("stake_delta"),
    )
    return with_running_aggregates(
        totals,
        STAKE_KEY,
        TIME_ORDER,
        like=stakes,
        staker_balance=RunningSum("stake_delta"),
    ).selectExpr(
        "block_number",
        "log_index",
        *STAKE_KEY,
        "staker_balance",
        "total_stake",
        "try_divide(CAST(staker_balance AS DOUBLE), CAST(total_stake AS DOUBLE)) AS stake_share",
    )


def contract_credits(credits: DataFrame, stakes: DataFrame) -> DataFrame:
    """Return the non-zero position credits earned by staking contracts, summed per contract and log position."""
    nonzero_credits = credits.filter("earned != 0").selectExpr(
        "address AS staking_contract", *TIME_ORDER, "earned"
    )
    return sum_credits(
        nonzero_credits.join(
            get_staking_contracts(stakes, "staking_contract"),
            "staking_contract",
            "left_semi",
        )
    )


def sum_credits(staking_credits: DataFrame) -> DataFrame:
    """Sum credits per staking contract and log position."""
    return staking_credits.groupBy("staking_contract", *TIME_ORDER).agg(
        *exprs(f"{reward_sum('earned')} AS earned")
    )


def with_total_stake(staking_credits: DataFrame, stakes: DataFrame) -> DataFrame:
    """Union contract credits with stake events and add each contract's running total_stake."""
    combined = stakes.selectExpr(
        *STAKE_KEY, *TIME_ORDER, "stake_delta", "0D AS earned"
    ).unionByName(
        staking_credits.selectExpr(
            "*", "CAST(NULL AS STRING) AS staker", f"{ZERO_AMOUNT} AS stake_delta"
        )
    )
    return with_running_aggregates(
        combined,
        ["staking_contract"],
        SPLIT_ORDER,
        total_stake=RunningSum("stake_delta"),
    )


def staker_rewards(staking_credits: DataFrame, stakes: DataFrame) -> DataFrame:
    """Compute each staker's reward and final_stake per contract.

    Each contract credit is split pro rata by the stakes just before it, and is dropped if they sum to zero.
    A reward index per unit of stake avoids joining credits to stakers.
    """
    key_columns = (*STAKE_KEY, *TIME_ORDER)
    yields = with_total_stake(staking_credits, stakes).selectExpr(
        *key_columns,
        "stake_delta AS delta",
        f"{reward_per_unit('earned', 'total_stake')} AS stake_yield",
    )
    balance_changes = (
        with_running_aggregates(
            yields,
            ["staking_contract"],
            SPLIT_ORDER,
            backward=True,
            unit_index=reward_index_fold("stake_yield"),
        )
        .filter("staker IS NOT NULL")
        .selectExpr(*key_columns, "delta", "unit_index")
    )
    closing_rows = (
        stakes.selectExpr(*STAKE_KEY)
        .distinct()
        .selectExpr("*", END_OF_TIME, "0L", ZERO_AMOUNT, wide.ZERO)
    )
    return (
        settle_balance_changes(
            balance_changes.union(closing_rows), STAKE_KEY, TIME_ORDER, like=stakes
        )
        .groupBy(*STAKE_KEY)
        .agg(*exprs(f"{reward_sum('earned')} AS reward", "sum(delta) AS final_stake"))
    )


def filter_direct_rewards(
    rewards: DataFrame, stakes: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Keep rewards whose address is neither a staking contract nor an exchange contract."""
    return rewards.join(
        get_staking_contracts(stakes).union(contracts), "address", "left_anti"
    )


def provider_earnings(
    staking_rewards: DataFrame,
    credits: DataFrame,
    stakes: DataFrame,
    contracts: DataFrame,
) -> DataFrame:
    """Sum each provider's earnings from directly held positions and from staking."""
    address_rewards = credits.groupBy("address").agg(
        *exprs(f"{reward_sum('earned')} AS reward")
    )
    return (
        filter_direct_rewards(address_rewards, stakes, contracts)
        .union(staking_rewards.selectExpr("staker", "reward"))
        .groupBy("address")
        .agg(*exprs(f"{reward_sum('reward')} AS earnings"))
    )
