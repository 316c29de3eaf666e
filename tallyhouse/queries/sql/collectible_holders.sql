-- uses: transfer_legs protocol_contracts
SELECT address, sum(delta)::DOUBLE / 1e18 AS balance
FROM transfer_legs
WHERE token_address IN (SELECT address FROM known_addresses WHERE address_role = 'collectible_token')
  AND block_timestamp < (SELECT cutoff FROM terms)
  AND address NOT IN (FROM protocol_contracts)
GROUP BY address
HAVING sum(delta) >= 1000000000000000000
