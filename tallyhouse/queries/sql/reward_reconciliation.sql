-- uses: own_positions staker_rewards staking_credits stake_splits position_rewards pool_intervals
WITH sums(bucket, amount) AS (
    SELECT 'direct', fsum(reward) FROM own_positions
    UNION ALL SELECT 'stakers', fsum(reward) FROM staker_rewards
    UNION ALL SELECT 'unstaked', fsum(earned)
    FROM staking_credits ANTI JOIN stake_splits USING (staking_contract, block_timestamp, log_index)
    UNION ALL SELECT 'protocol', fsum(reward) FROM position_rewards
    WHERE address IN (FROM protocol_contracts) AND address NOT IN (SELECT staking_contract FROM stake_events)
    UNION ALL SELECT 'no_value', sum(seconds)
    FROM (SELECT DISTINCT starts, seconds FROM pool_intervals WHERE total_value = 0)
)
SELECT bucket, coalesce(amount, 0) AS amount FROM sums
