-- uses: own_positions staker_rewards
SELECT address, fsum(reward) AS earnings
FROM (SELECT address, reward FROM own_positions UNION ALL SELECT staker, reward FROM staker_rewards)
GROUP BY address
