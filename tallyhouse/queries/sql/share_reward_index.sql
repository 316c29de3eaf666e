-- uses: valued_ledger pool_intervals
WITH stepped AS (
    SELECT *, lag(block_timestamp) OVER by_pool AS since, lag(share_supply) OVER by_pool AS earlier_supply
    FROM valued_ledger
    WINDOW by_pool AS (PARTITION BY pool ORDER BY block_timestamp, log_index, leg, address)
), earned AS (
    SELECT s.block_timestamp, log_index, leg, s.pool, address, s.share_supply, earlier_supply,
           coalesce(fsum(reward), 0) AS pool_earned
    FROM stepped s
    LEFT JOIN pool_intervals i ON i.pool = s.pool AND i.starts >= since AND i.starts < s.block_timestamp
    GROUP BY ALL
)
SELECT * EXCLUDE (earlier_supply),
       sum(coalesce(pool_earned * 1e18 / nullif(earlier_supply::DOUBLE, 0), 0))
           OVER (PARTITION BY pool ORDER BY block_timestamp, log_index, leg, address) AS reward_per_share
FROM earned
