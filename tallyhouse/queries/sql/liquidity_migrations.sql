-- uses: v1_trades sound_transfers v2_pools
SELECT x.block_number, x.log_index, x.caller AS provider, x.pool AS v1_pool, p.pool AS v2_pool,
       (epoch(e.block_timestamp) - epoch(x.block_timestamp))::BIGINT AS delay_seconds
FROM v1_trades x
JOIN sound_transfers e ON e.to_address = x.caller AND (e.block_number, e.log_index) > (x.block_number, x.log_index)
JOIN v2_pools p ON p.pool = e.token_address AND x.token IN (p.token0, p.token1)
WHERE x.event = 'RemoveLiquidity' AND e.from_address = '0x' || repeat('0', 40) AND e.value::DOUBLE > 0
  AND delay_seconds <= 604800
QUALIFY row_number() OVER (PARTITION BY x.block_number, x.log_index ORDER BY e.block_number, e.log_index) = 1
