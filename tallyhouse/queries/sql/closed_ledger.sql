-- uses: pool_ledger closing_rows hub
SELECT *, CASE WHEN token0 = '' THEN 'v1' WHEN (FROM hub) IN (token0, token1) THEN 'hub' ELSE 'secondary' END AS kind,
       CASE WHEN token0 = (FROM hub) THEN token1 WHEN token1 = (FROM hub) THEN token0 END AS hub_pool_of
FROM (
    SELECT * FROM pool_ledger
    UNION ALL
    SELECT block_timestamp, log_index, leg, pool, address, event, token0, token1, 0, 0, 0, 0
    FROM closing_rows JOIN (SELECT DISTINCT pool, token0, token1 FROM pool_ledger) USING (pool)
)
