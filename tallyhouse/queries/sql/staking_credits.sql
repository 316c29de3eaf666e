-- uses: position_credits stake_events
SELECT address AS staking_contract, block_timestamp, log_index, fsum(earned) AS earned
FROM position_credits
WHERE address IN (SELECT staking_contract FROM stake_events)
GROUP BY ALL
