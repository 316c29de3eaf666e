-- uses: v2_syncs
SELECT pool,
       count(*) FILTER (digits > 29) AS overflow_syncs,
       count(*) AS all_syncs,
       min(block_timestamp) FILTER (digits > 29) AS first_overflow,
       max(digits)::INTEGER AS max_digits
FROM (SELECT *, greatest(length(reserve0), length(reserve1)) AS digits FROM v2_syncs)
GROUP BY pool
HAVING max(digits) > 29
