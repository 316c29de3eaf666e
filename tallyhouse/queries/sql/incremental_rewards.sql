-- uses: position_rewards position_intervals
SELECT pool, address, coalesce(gained, 0) AS first_reward, reward
FROM position_rewards
LEFT JOIN (
    SELECT pool, address, fsum(reward) AS gained
    FROM position_intervals WHERE ends < TIMESTAMPTZ '2020-08-01 00:00:00+00' GROUP BY ALL
) USING (pool, address)
