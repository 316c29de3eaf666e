-- uses: v1_trades
SELECT caller AS address, count(*) AS purchases, count(DISTINCT pool) AS pools, count(pause) AS reversals,
       count(*) FILTER (pause <= 3600) AS round_trips, min(pause) AS quickest_reversal
FROM (
    SELECT caller, pool,
           CASE WHEN lag(event) OVER own != event
                THEN date_diff('second', lag(block_timestamp) OVER own, block_timestamp) END AS pause
    FROM v1_trades
    WHERE event IN ('TokenPurchase', 'EthPurchase') AND block_timestamp < (SELECT cutoff FROM terms)
    WINDOW own AS (PARTITION BY pool, caller ORDER BY block_number, log_index)
)
GROUP BY caller
