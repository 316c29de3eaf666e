-- uses: v2_syncs overflowing_pools
SELECT block_number, log_index, block_timestamp, pool,
       r0 - lag(r0, 1, 0) OVER chain AS reserve0_delta,
       r1 - lag(r1, 1, 0) OVER chain AS reserve1_delta,
       hub_reserve - lag(hub_reserve, 1, 0) OVER chain AS hub_delta
FROM (
    SELECT *, TRY_CAST(reserve0 AS DECIMAL(38, 0)) AS r0, TRY_CAST(reserve1 AS DECIMAL(38, 0)) AS r1
    FROM v2_syncs ANTI JOIN overflowing_pools USING (pool)
)
WINDOW chain AS (PARTITION BY pool ORDER BY block_number, log_index)
