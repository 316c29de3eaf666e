-- uses: position_intervals
WITH pieces AS (
    SELECT *, unnest(generate_series(date_trunc('month', starts), ends - INTERVAL 1 SECOND, INTERVAL 1 MONTH)) AS month
    FROM (SELECT DISTINCT starts, ends FROM position_intervals)
), parts AS (
    SELECT starts, month::DATE AS reward_month,
           epoch(least(ends, month + INTERVAL 1 MONTH)) - epoch(greatest(starts, month)) AS in_month
    FROM pieces
)
SELECT reward_month, address, count(DISTINCT pool) AS pools, fsum(reward * in_month / seconds) AS reward
FROM position_intervals JOIN parts USING (starts)
GROUP BY ALL
