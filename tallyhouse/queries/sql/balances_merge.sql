-- uses: transfer_legs
SELECT token_address, address, sum(delta)::DECIMAL(38, 0) AS balance
FROM transfer_legs
GROUP BY ALL
HAVING sum(delta) != 0
