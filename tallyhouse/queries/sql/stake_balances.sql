-- uses: stake_events
SELECT *, staker_balance::DOUBLE / nullif(total_stake, 0)::DOUBLE AS stake_share
FROM (
    SELECT block_number, log_index, staking_contract, staker,
           sum(stake_delta) OVER (PARTITION BY staking_contract, staker ORDER BY block_number, log_index)
               AS staker_balance,
           sum(stake_delta) OVER (PARTITION BY staking_contract ORDER BY block_number, log_index) AS total_stake
    FROM stake_events
)
