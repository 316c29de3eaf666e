-- uses: provider_earnings protocol_users holding_spells stake_events
SELECT address, CASE WHEN address IN (SELECT staker FROM stake_events) THEN 'stake' ELSE 'transfer' END AS named_in
FROM provider_earnings
WHERE earnings = 0 AND address NOT IN (FROM protocol_users) AND address NOT IN (SELECT address FROM holding_spells)
