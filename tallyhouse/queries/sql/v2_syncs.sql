-- uses: decoded_logs v2_pools hub
SELECT block_number, log_index, block_timestamp, pool, token0, token1,
       input['reserve0'] AS reserve0,
       input['reserve1'] AS reserve1,
       TRY_CAST(CASE WHEN token0 = (FROM hub) THEN input['reserve0']
                     WHEN token1 = (FROM hub) THEN input['reserve1']
                     ELSE '0' END AS DECIMAL(29, 0))::DECIMAL(38, 0) AS hub_reserve
FROM decoded_logs JOIN v2_pools ON pool = emitter
WHERE event = 'Sync'
