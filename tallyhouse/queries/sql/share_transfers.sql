-- uses: sound_transfers pool_registry
SELECT block_number, log_index, block_timestamp, pool, from_address, to_address,
       TRY_CAST(TRY_CAST(value AS HUGEINT) // CASE WHEN address_role = 'trimmed_pool' THEN 1000 ELSE 1 END
                AS DECIMAL(29, 0))::DECIMAL(38, 0) AS shares
FROM sound_transfers
JOIN pool_registry ON pool = token_address
LEFT JOIN known_addresses ON address = pool
