-- uses: pool_intervals linking_tokens
SELECT pool, kind, fsum(reward) AS reward, arg_max(pool_value, starts) AS final_value
FROM pool_intervals JOIN linking_tokens USING (pool)
GROUP BY pool, kind
