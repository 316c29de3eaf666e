-- uses: pool_ledger
SELECT pool, address, (SELECT max(block_timestamp) FROM pool_ledger) AS block_timestamp,
       1000000001::BIGINT AS log_index, 0 AS leg, 'End' AS event, sum(share_delta) AS closing_shares
FROM pool_ledger
GROUP BY pool, address
