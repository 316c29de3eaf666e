-- uses: provider_earnings
SELECT *, row_number() OVER best_first AS place,
       sum(earnings) OVER best_first / nullif(sum(earnings) OVER (), 0) AS cumulative_share
FROM provider_earnings
WINDOW best_first AS (ORDER BY earnings DESC, address)
