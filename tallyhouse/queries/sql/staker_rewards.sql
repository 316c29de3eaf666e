-- uses: staking_credits stake_splits stake_events
SELECT staking_contract, staker, coalesce(any_value(gained), 0) AS reward, sum(stake_delta) AS final_stake
FROM stake_events
LEFT JOIN (
    SELECT staking_contract, staker, fsum(earned * part) AS gained
    FROM staking_credits JOIN stake_splits USING (staking_contract, block_timestamp, log_index)
    GROUP BY ALL
) USING (staking_contract, staker)
GROUP BY staking_contract, staker
