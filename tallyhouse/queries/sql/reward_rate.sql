-- uses: pool_intervals
WITH intervals AS (
    SELECT starts, any_value(seconds) AS seconds, any_value(total_value) AS total_value
    FROM pool_intervals GROUP BY starts
)
SELECT starts AS block_timestamp, total_value,
       lag(seconds, 1, 0) OVER (ORDER BY starts)::BIGINT AS granted,
       coalesce(sum(seconds * 1e18 / nullif(total_value, 0))
                OVER (ORDER BY starts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS reward_per_coin
FROM intervals
