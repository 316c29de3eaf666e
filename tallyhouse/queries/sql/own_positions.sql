-- uses: position_rewards stake_events protocol_contracts
SELECT * FROM position_rewards
WHERE address NOT IN (SELECT staking_contract FROM stake_events) AND address NOT IN (FROM protocol_contracts)
