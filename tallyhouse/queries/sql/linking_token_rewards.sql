-- uses: pool_rewards pool_intervals linking_tokens
WITH per_token AS (
    SELECT linking_token, fsum(gain) AS gained
    FROM (
        SELECT linking_token, any_value(seconds * 1e18 * price::DOUBLE / total_value) AS gain
        FROM pool_intervals
        WHERE secondary_tokens != 0 AND total_value != 0
        GROUP BY linking_token, starts
    )
    GROUP BY linking_token
)
SELECT linking_token, count(*) AS secondary_pools, fsum(reward) AS reward,
       coalesce(any_value(gained), 0) AS reward_per_token
FROM linking_tokens JOIN pool_rewards USING (pool, kind) LEFT JOIN per_token USING (linking_token)
WHERE kind = 'secondary'
GROUP BY linking_token
