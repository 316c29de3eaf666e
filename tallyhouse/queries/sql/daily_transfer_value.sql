-- uses: sound_transfers token_prices hub
SELECT token_address, transfer_day, count(*) AS transfers, count(*) FILTER (price = 0) AS unpriced,
       fsum(amount::DOUBLE * price::DOUBLE) / 1e18 AS coins
FROM (
    SELECT token_address, t.block_timestamp::DATE AS transfer_day, amount,
           CASE WHEN token_address = (FROM hub) THEN 1 ELSE coalesce(p.price, 0) END AS price
    FROM sound_transfers t
    ASOF LEFT JOIN token_prices p ON p.token = t.token_address AND t.block_timestamp >= p.block_timestamp
    WHERE amount IS NOT NULL
)
GROUP BY ALL
