-- uses: v1_trades
SELECT *, sum(hub_delta) OVER (PARTITION BY pool ORDER BY block_number, log_index) AS hub_reserve
FROM (
    SELECT block_number, log_index, block_timestamp, pool, event,
           (CASE WHEN event IN ('RemoveLiquidity', 'EthPurchase') THEN '-' ELSE '' END || eth)::DECIMAL(38, 0)
               AS hub_delta
    FROM v1_trades
    WHERE length(eth) <= 29
)
