-- uses: protocol_users provider_earnings collectible_users own_positions staker_rewards
WITH grants AS (
    SELECT address, 'user' AS origin, '' AS via, (SELECT user_reward FROM terms) AS amount
    FROM protocol_users FULL JOIN provider_earnings USING (address)
    UNION ALL
    SELECT address, 'collectible', '', (SELECT collectible_reward FROM terms) FROM collectible_users
), factor AS (
    SELECT coalesce((total_reward - (SELECT coalesce(sum(amount), 0) FROM grants))
                    / (SELECT nullif(fsum(earnings), 0) FROM provider_earnings), 0)
    FROM terms
)
SELECT * FROM grants
UNION ALL SELECT address, 'pool', pool, reward * (FROM factor) FROM own_positions
UNION ALL SELECT staker, 'staking', staking_contract, reward * (FROM factor) FROM staker_rewards
