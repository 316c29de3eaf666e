-- uses: position_rewards protocol_contracts stake_events
SELECT pool, (row_number() OVER (PARTITION BY pool ORDER BY reward DESC, address))::INTEGER AS place, address, reward,
       reward / sum(reward) OVER (PARTITION BY pool) AS reward_share,
       address IN (SELECT staking_contract FROM stake_events) AS is_staking_contract
FROM position_rewards
WHERE reward > 0 AND address NOT IN (FROM protocol_contracts)
QUALIFY place <= 10
