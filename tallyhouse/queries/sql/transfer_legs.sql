-- uses: sound_transfers
SELECT block_number, block_timestamp, token_address, from_address AS address, -amount AS delta
FROM sound_transfers WHERE amount IS NOT NULL
UNION ALL
SELECT block_number, block_timestamp, token_address, to_address, amount
FROM sound_transfers WHERE amount IS NOT NULL
