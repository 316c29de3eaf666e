-- uses: address_payouts
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY cohort ORDER BY earnings) AS i, count(*) OVER (PARTITION BY cohort) AS n
    FROM (SELECT unnest([reasons, 'all']) AS cohort, earnings FROM address_payouts)
)
SELECT cohort, n AS addresses, fsum(earnings) AS total, median(earnings) AS median_earnings,
       fsum(earnings) FILTER (i > n - ceil(n / 100)) / nullif(total, 0) AS top_share,
       fsum((2 * i - n - 1) * earnings) / nullif(n * total, 0) AS gini
FROM numbered
GROUP BY cohort, n
