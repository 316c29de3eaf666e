-- uses: token_prices
WITH bars AS (
    SELECT token, block_timestamp::DATE AS price_day, count(*) AS updates,
           arg_min(price, block_timestamp) AS open_price, max(price) AS high_price, min(price) AS low_price,
           arg_max(price, block_timestamp) AS close_price
    FROM token_prices GROUP BY ALL
), spans AS (
    SELECT token, price, epoch(block_timestamp) AS starts,
           lead(epoch(block_timestamp), 1, 1e12) OVER (PARTITION BY token ORDER BY block_timestamp) AS ends
    FROM token_prices
), means AS (
    SELECT token, price_day, fsum(price::DOUBLE * seconds) / sum(seconds) AS mean_price
    FROM (
        SELECT *, least(ends, epoch(price_day + 1)) - greatest(starts, epoch(price_day)) AS seconds
        FROM bars JOIN spans USING (token)
    )
    WHERE seconds > 0
    GROUP BY ALL
)
SELECT * FROM bars JOIN means USING (token, price_day)
