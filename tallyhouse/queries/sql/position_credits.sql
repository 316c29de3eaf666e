-- uses: closed_ledger position_intervals
SELECT r.block_timestamp, r.log_index, r.leg, r.pool, r.address, r.share_balance,
       CASE WHEN r.nth_of_block = 1 THEN coalesce(g.gained, 0) ELSE 0 END AS earned
FROM (
    SELECT *,
           sum(share_delta) OVER (PARTITION BY pool, address ORDER BY block_timestamp, log_index, leg) AS share_balance,
           row_number() OVER (PARTITION BY pool, address, block_timestamp ORDER BY log_index, leg) AS nth_of_block,
           CASE WHEN event = 'End' THEN 'infinity' ELSE block_timestamp END AS until
    FROM closed_ledger WHERE address != ''
) r
LEFT JOIN (SELECT pool, address, until, fsum(reward) AS gained FROM position_intervals GROUP BY ALL) g
    USING (pool, address, until)
