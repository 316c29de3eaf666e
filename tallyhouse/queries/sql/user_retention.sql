-- uses: contacts
WITH cohorts AS (
    SELECT address, date_trunc('month', min(block_timestamp))::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_users
    FROM contacts GROUP BY address
)
SELECT cohort_month, date_diff('month', cohort_month, block_timestamp::DATE)::INTEGER AS months_later,
       count(DISTINCT address) AS active_users, cohort_users, active_users / cohort_users AS retention
FROM contacts JOIN cohorts USING (address)
GROUP BY cohort_month, months_later, cohort_users
