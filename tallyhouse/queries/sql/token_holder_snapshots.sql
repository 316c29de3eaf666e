-- uses: transfer_legs protocol_contracts
WITH months AS (
    SELECT token_address,
           unnest(generate_series(date_trunc('month', min(block_timestamp)),
                                  (SELECT max(block_timestamp) FROM transfer_legs), INTERVAL 1 MONTH)) AS month
    FROM transfer_legs GROUP BY token_address
), balances AS (
    SELECT token_address, month, sum(delta)::DECIMAL(38, 0) AS balance,
           sum(delta) >= 1000000000000000000 AND address != '0x' || repeat('0', 40)
               AND address NOT IN (FROM protocol_contracts) AS holds
    FROM months JOIN transfer_legs USING (token_address)
    WHERE block_timestamp < month + INTERVAL 1 MONTH
    GROUP BY token_address, month, address
)
SELECT token_address, month::DATE AS snapshot_month, count(*) FILTER (holds) AS holders,
       coalesce(sum(balance) FILTER (holds), 0) AS held, coalesce(max(balance) FILTER (holds), 0) AS largest
FROM balances
GROUP BY ALL
