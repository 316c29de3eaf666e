-- uses: pool_ledger protocol_contracts
WITH providers AS (
    SELECT *, count(*) OVER (PARTITION BY pool) AS size
    FROM (
        SELECT DISTINCT pool, address FROM pool_ledger
        WHERE share_delta > 0 AND address != '0x' || repeat('0', 40) AND address NOT IN (FROM protocol_contracts)
    )
    QUALIFY size >= 3
)
SELECT a.pool AS pool_a, b.pool AS pool_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM providers a JOIN providers b ON a.address = b.address AND a.pool < b.pool
GROUP BY a.pool, b.pool, a.size, b.size
HAVING 6 * count(*) >= a.size + b.size
