-- uses: pool_intervals pool_ledger
-- Every position in every interval in which it holds shares. `until` is the time of its next share movement.
WITH holdings AS (
    SELECT pool, address, block_timestamp AS since,
           lead(block_timestamp, 1, 'infinity') OVER so_far AS until,
           sum(sum(share_delta)) OVER so_far AS shares
    FROM pool_ledger
    WHERE event = 'Transfer' AND address != '0x' || repeat('0', 40)
    GROUP BY pool, address, block_timestamp
    WINDOW so_far AS (PARTITION BY pool, address ORDER BY block_timestamp)
)
SELECT h.pool, h.address, h.until, i.starts, i.ends, i.seconds,
       CASE WHEN i.share_supply = 0 THEN 0 ELSE i.reward * h.shares::DOUBLE / i.share_supply::DOUBLE END AS reward
FROM holdings h
JOIN pool_intervals i ON i.pool = h.pool AND i.starts >= h.since AND i.starts < h.until
WHERE h.shares != 0 AND i.seconds > 0
