-- uses: closed_ledger
WITH numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY block_timestamp, log_index) AS step FROM closed_ledger
), depths AS (
    SELECT hub_pool_of AS token, step, sum(hub_delta) OVER (PARTITION BY hub_pool_of ORDER BY step) AS depth
    FROM numbered WHERE kind = 'hub' AND event = 'Sync'
), votes AS (
    SELECT r.pool, r.kind, r.token0, r.token1, r.hub_pool_of,
           count(*) FILTER (r.kind = 'secondary' AND coalesce(a.depth, 0) >= coalesce(b.depth, 0)) AS votes0,
           count(*) FILTER (r.kind = 'secondary' AND coalesce(a.depth, 0) < coalesce(b.depth, 0)) AS votes1
    FROM numbered r
    ASOF LEFT JOIN depths a ON a.token = r.token0 AND r.step >= a.step
    ASOF LEFT JOIN depths b ON b.token = r.token1 AND r.step >= b.step
    GROUP BY ALL
)
SELECT pool, kind, coalesce(hub_pool_of, CASE WHEN votes0 > votes1 THEN token0 ELSE token1 END) AS linking_token,
       votes0, votes1
FROM votes
