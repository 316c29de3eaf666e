-- uses: v1_flows sync_deltas share_legs v2_pools
SELECT block_timestamp, log_index, coalesce(leg, 0) AS leg, pool, coalesce(address, '') AS address, event,
       coalesce(token0, '') AS token0,
       coalesce(token1, '') AS token1,
       coalesce(share_delta, 0) AS share_delta,
       coalesce(reserve0_delta, 0) AS reserve0_delta,
       coalesce(reserve1_delta, 0) AS reserve1_delta,
       coalesce(hub_delta, 0) AS hub_delta
FROM (
    SELECT * FROM v1_flows
    UNION ALL BY NAME SELECT *, 'Sync' AS event FROM sync_deltas
    UNION ALL BY NAME SELECT *, 'Transfer' AS event FROM share_legs
)
LEFT JOIN v2_pools USING (pool)
WHERE block_timestamp < (SELECT cutoff FROM terms)
