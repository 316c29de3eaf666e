-- uses: share_transfers
SELECT block_number, log_index, unnest([-1, 1]) AS leg, block_timestamp, pool,
       unnest([from_address, to_address]) AS address, unnest([-shares, shares]) AS share_delta
FROM share_transfers
WHERE shares IS NOT NULL
