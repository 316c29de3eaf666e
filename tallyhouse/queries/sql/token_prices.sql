-- uses: sync_deltas v2_pools hub
WITH reserves AS (
    SELECT DISTINCT CASE WHEN hub_first THEN token1 ELSE token0 END AS token, block_timestamp,
           sum(hub_delta) OVER so_far AS hub_reserve,
           sum(CASE WHEN hub_first THEN reserve1_delta ELSE reserve0_delta END) OVER so_far AS token_reserve
    FROM sync_deltas
    JOIN (SELECT *, token0 = (FROM hub) AS hub_first FROM v2_pools WHERE (FROM hub) IN (token0, token1)) USING (pool)
    WINDOW so_far AS (PARTITION BY CASE WHEN hub_first THEN token1 ELSE token0 END ORDER BY block_timestamp)
)
SELECT *, CASE WHEN hub_reserve < 1000000000000000000 OR token_reserve = 0 THEN 0
               ELSE (hub_reserve::HUGEINT * 1000000000 + token_reserve::HUGEINT // 2) // token_reserve::HUGEINT
          END::DECIMAL(38, 0) * 0.000000001 AS price
FROM reserves
