-- uses: contacts provider_earnings
WITH activity AS (
    SELECT address, count(DISTINCT block_timestamp::DATE) AS active_days,
           address IN (SELECT address FROM provider_earnings) AS provides
    FROM contacts WHERE block_timestamp < (SELECT cutoff FROM terms)
    GROUP BY address
)
SELECT least_days,
       (SELECT count(*) FROM activity WHERE active_days >= least_days) AS users,
       (SELECT count(*) FROM activity WHERE active_days < least_days) AS excluded,
       (SELECT count(*) FROM activity WHERE active_days < least_days AND provides) AS excluded_providers,
       (SELECT count(*) FROM activity WHERE active_days < least_days AND NOT provides)
           * (SELECT user_reward FROM terms) AS freed
FROM (SELECT DISTINCT active_days AS least_days FROM activity)
