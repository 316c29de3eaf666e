-- uses: position_credits closing_rows
SELECT pool, address, fsum(earned) AS reward, any_value(closing_shares) AS final_shares
FROM position_credits JOIN closing_rows USING (pool, address)
GROUP BY pool, address
