-- uses: pool_ledger
WITH balances AS (
    SELECT pool, address, block_timestamp, sum(sum(share_delta)) OVER so_far AS shares,
           lead(block_timestamp) OVER so_far AS until
    FROM pool_ledger
    WHERE event = 'Transfer' AND address != '0x' || repeat('0', 40)
    GROUP BY pool, address, block_timestamp
    WINDOW so_far AS (PARTITION BY pool, address ORDER BY block_timestamp)
), numbered AS (
    SELECT *, count(*) FILTER (shares <= 0) OVER (PARTITION BY pool, address ORDER BY block_timestamp) AS spell,
           (epoch(coalesce(until, (SELECT max(block_timestamp) FROM pool_ledger))) - epoch(block_timestamp))::BIGINT
               AS seconds
    FROM balances
)
SELECT pool, address, min(block_timestamp) AS spell_start, arg_max_null(until, block_timestamp) AS spell_end,
       sum(seconds)::BIGINT AS held_seconds, max(shares) AS peak_shares,
       fsum(shares::DOUBLE * seconds) / sum(seconds) AS mean_shares
FROM numbered
WHERE shares > 0
GROUP BY pool, address, spell
HAVING sum(seconds) > 0
