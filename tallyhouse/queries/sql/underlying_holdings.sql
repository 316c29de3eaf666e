-- uses: token_balances pool_registry closing_rows staker_rewards
WITH holders AS (
    SELECT pool, address AS owner, closing_shares AS units, sum(closing_shares) OVER (PARTITION BY pool) AS total
    FROM closing_rows WHERE closing_shares != 0 AND address != '0x' || repeat('0', 40) QUALIFY total != 0
), stakers AS (
    SELECT staking_contract, staker, final_stake, sum(final_stake) OVER (PARTITION BY staking_contract) AS all_stakes
    FROM staker_rewards WHERE final_stake != 0 QUALIFY all_stakes != 0
), traded AS (
    SELECT DISTINCT pool, unnest([token0, token1]) AS token FROM pool_registry
), paths AS (
    SELECT token_address, coalesce(staker, owner, b.address) AS address, owner, staker,
           balance::DOUBLE * coalesce(units::DOUBLE / total::DOUBLE, 1)
               * coalesce(final_stake::DOUBLE / all_stakes::DOUBLE, 1) AS amount
    FROM token_balances b
    LEFT JOIN traded t ON t.pool = b.address AND t.token = token_address
    LEFT JOIN holders h ON h.pool = t.pool
    LEFT JOIN stakers ON staking_contract = owner
)
SELECT token_address, address, coalesce(fsum(amount) FILTER (owner IS NULL), 0) AS direct,
       coalesce(fsum(amount) FILTER (owner IS NOT NULL AND staker IS NULL), 0) AS pooled,
       coalesce(fsum(amount) FILTER (staker IS NOT NULL), 0) AS staked
FROM paths
GROUP BY ALL
