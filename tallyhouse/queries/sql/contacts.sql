-- uses: protocol_contracts pool_registry
SELECT from_address AS address, to_address, block_timestamp, kind, status
FROM (
    SELECT DISTINCT * EXCLUDE (value), 'call' AS kind FROM call_traces WHERE call_type = 'call'
    UNION ALL BY NAME
    SELECT DISTINCT * EXCLUDE (value), 'transfer' AS kind FROM token_transfers
    WHERE token_address IN (SELECT unnest([pool, token0, token1]) FROM pool_registry)
)
WHERE to_address IN (FROM protocol_contracts) AND from_address NOT IN (FROM protocol_contracts)
