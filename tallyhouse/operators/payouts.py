"""Allocate the total reward: flat grants first, then the remainder pro rata among liquidity providers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.amounts import UNITS_PER_COIN, strip_leading_zeros
from tallyhouse.functions.sql import double, exprs
from tallyhouse.operators.accrual import reward_sum
from tallyhouse.terms import Terms

# Published amounts are truncated to six decimal places.
PUBLISHED_UNIT = 10**12


def entitlements(
    users: DataFrame, collectible_users: DataFrame, providers: DataFrame
) -> DataFrame:
    """Return one row per eligible address with is_user, is_collectible and `provided` (null for non-providers).

    Every provider counts as a user, even if it earned nothing.
    """
    return (
        providers.selectExpr(
            "address",
            "true AS is_user",
            "false AS is_collectible",
            "earnings AS provided",
        )
        .union(users.selectExpr("address", "true", "false", "NULL"))
        .union(collectible_users.selectExpr("address", "false", "true", "NULL"))
        .groupBy("address")
        .agg(
            *exprs(
                "any(is_user) AS is_user",
                "any(is_collectible) AS is_collectible",
                "sum(provided) AS provided",
            )
        )
    )


def payout_per_reward_unit(recipients: DataFrame, terms: Terms) -> float:
    """Divide the reward remaining after grants by total provider earnings, or return zero if there are none."""
    user_count, collector_count, total_earnings = recipients.selectExpr(
        "count_if(is_user)", "count_if(is_collectible)", reward_sum("provided")
    ).first()
    remaining_reward = (
        terms.total_reward
        - user_count * terms.user_reward
        - collector_count * terms.collectible_reward
    )
    return remaining_reward / total_earnings if total_earnings else 0.0


def address_payouts(recipients: DataFrame, terms: Terms) -> DataFrame:
    """Compute each address's earnings and list its eligibility reasons in alphabetical order."""
    return recipients.selectExpr(
        "address",
        f"""IF(is_user, {double(terms.user_reward)}, 0D)
            + IF(is_collectible, {double(terms.collectible_reward)}, 0D)
            + coalesce(provided * {double(payout_per_reward_unit(recipients, terms))}, 0D) AS earnings""",
        """concat_ws(',', IF(is_collectible, 'collectible', NULL),
                          IF(provided IS NOT NULL, 'lp', NULL),
                          IF(is_user, 'user', NULL)) AS reasons""",
    )


def payout_breakdown(
    recipients: DataFrame,
    direct_rewards: DataFrame,
    staking_rewards: DataFrame,
    terms: Terms,
) -> DataFrame:
    """Break each payout down into one row per grant, directly held position and staking contract."""
    payout_expr = f"reward * {double(payout_per_reward_unit(recipients, terms))}"
    return (
        direct_rewards.selectExpr(
            "address", "'pool' AS origin", "pool AS via", f"{payout_expr} AS amount"
        )
        .union(
            staking_rewards.selectExpr(
                "staker", "'staking'", "staking_contract", payout_expr
            )
        )
        .union(
            recipients.filter("is_user").selectExpr(
                "address", "'user'", "''", double(terms.user_reward)
            )
        )
        .union(
            recipients.filter("is_collectible").selectExpr(
                "address", "'collectible'", "''", double(terms.collectible_reward)
            )
        )
    )


def with_hex_units(df: DataFrame, amount_column: str, output_column: str) -> DataFrame:
    """Add `output_column`: the double `amount_column` in hex base units, truncated to six decimal places.

    The result is exact for every finite amount, and null for a negative or non-finite one. A double too
    large for a bigint has trailing zero bits, which are factored out as whole hex digits and re-appended.
    """
    divisor = f"{16**15}BD"
    high_hex = f"hex(_units DIV {divisor})"
    low_hex = f"lpad(hex(CAST(_units % {divisor} AS BIGINT)), 15, '0')"
    hex_digits = strip_leading_zeros(f"concat({high_hex}, {low_hex})")
    return (
        df.selectExpr(
            "*",
            f"IF({amount_column} >= 0 AND {amount_column} < double('inf'), {amount_column}, NULL) AS _tokens",
        )
        .selectExpr(
            "*",
            "CAST(ceil(log(16, greatest(_tokens / pow(16, 14), 1D))) AS INT) AS _zeros",
        )
        .selectExpr("*", "_tokens / pow(16, _zeros) AS _head")
        .selectExpr(
            "*",
            f"""floor(_head) * {UNITS_PER_COIN}BD
                + floor((_head - floor(_head)) * {double(UNITS_PER_COIN)}) DIV {PUBLISHED_UNIT} * {PUBLISHED_UNIT} AS _units""",
        )
        .selectExpr(
            *df.columns,
            f"concat('0x', lower({hex_digits}), repeat('0', _zeros)) AS {output_column}",
        )
    )


def payouts_hex(payouts: DataFrame) -> DataFrame:
    """Format the payout list for publication, adding earnings_hex."""
    return with_hex_units(payouts, "earnings", "earnings_hex").selectExpr(
        "address", "earnings", "earnings_hex", "reasons"
    )
