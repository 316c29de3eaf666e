-- uses: address_payouts protocol_contracts collectible_users protocol_users provider_earnings
WITH measured(test_case, test_value) AS (
    SELECT 'valid_addresses', count(*)::DOUBLE FROM address_payouts
    WHERE NOT regexp_full_match(address, '0x[0-9a-f]{40}')
    UNION ALL SELECT 'no_contracts', count(*) FROM address_payouts WHERE address IN (FROM protocol_contracts)
    UNION ALL SELECT 'total_paid', fsum(earnings) FROM address_payouts
    UNION ALL SELECT 'minimum_payout', min(earnings) FROM address_payouts
    UNION ALL SELECT 'redeemers', count(*) FROM collectible_redeemers
    UNION ALL SELECT 'holders', count(*) FROM collectible_holders
    UNION ALL SELECT 'collectible_users', count(*) FROM collectible_users
    UNION ALL SELECT 'users', count(*) FROM protocol_users
    UNION ALL SELECT 'providers', count(*) FROM provider_earnings
)
SELECT *, coalesce(CASE WHEN test_case IN ('valid_addresses', 'no_contracts') THEN test_value = 0
                        WHEN test_case = 'total_paid' THEN round(test_value) = (SELECT total_reward FROM terms)
                        WHEN test_case = 'minimum_payout' THEN test_value = (SELECT user_reward FROM terms)
                        ELSE test_value > 0 END, false) AS passes
FROM measured
