-- uses: sound_transfers
SELECT token_address, address, sum(delta::BIGNUM)::VARCHAR AS balance
FROM (
    SELECT token_address, unnest([from_address, to_address]) AS address, unnest(['-' || value, value]) AS delta
    FROM sound_transfers WHERE block_timestamp < (SELECT cutoff FROM terms)
)
GROUP BY token_address, address
HAVING balance NOT IN ('0', '-0')
