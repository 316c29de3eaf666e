-- uses: sound_transfers
SELECT from_address AS address, (sum(amount) // 1000000000000000000)::BIGINT AS redeemed
FROM sound_transfers JOIN known_addresses ON known_addresses.address = token_address
WHERE address_role = 'collectible_token' AND amount IS NOT NULL AND to_address = '0x' || repeat('0', 40)
  AND block_timestamp < (SELECT cutoff FROM terms)
GROUP BY from_address
