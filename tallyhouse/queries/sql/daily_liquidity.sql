-- uses: pool_intervals
WITH days AS (
    SELECT unnest(generate_series(min(starts)::DATE, max(starts)::DATE, INTERVAL 1 DAY))::DATE AS ledger_day
    FROM pool_intervals
), last_blocks AS (
    SELECT ledger_day, max(starts) AS starts
    FROM days JOIN (SELECT DISTINCT starts FROM pool_intervals) ON starts::DATE <= ledger_day
    GROUP BY ledger_day
)
SELECT pool, ledger_day, share_supply, pool_value, pool_value / nullif(total_value, 0) AS value_share
FROM last_blocks JOIN pool_intervals USING (starts)
