-- uses: sound_transfers pool_registry
SELECT token_address, count(*) AS transfers, count(*) - count(amount) AS oversized,
       max(value::BIGNUM)::VARCHAR AS max_value, (length(max_value) - 29)::INTEGER AS digits_to_trim,
       token_address IN (SELECT pool FROM pool_registry) AS is_pool
FROM sound_transfers
GROUP BY token_address
HAVING oversized > 0
