-- uses: transfer_legs
SELECT token_address, address, min(block_number) FILTER (balance < 0) AS first_block,
       min(balance) AS lowest_balance, arg_max(balance, block_number) AS final_balance
FROM (
    SELECT *, (sum(delta) OVER (PARTITION BY token_address, address ORDER BY block_number))::DECIMAL(38, 0) AS balance
    FROM transfer_legs WHERE address != '0x' || repeat('0', 40)
)
GROUP BY ALL
HAVING min(balance) < 0
