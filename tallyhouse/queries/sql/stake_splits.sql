-- uses: staking_credits stake_events
-- At the place of each credit to any staking contract: every staker's part of every contract that has stakes.
WITH stakes AS (
    SELECT c.block_timestamp, c.log_index, s.staking_contract, s.staker, sum(s.stake_delta) AS stake
    FROM (SELECT DISTINCT block_timestamp, log_index FROM staking_credits) c
    JOIN stake_events s ON (s.block_timestamp, s.log_index) < (c.block_timestamp, c.log_index)
    GROUP BY ALL
)
SELECT block_timestamp, log_index, staking_contract, staker, stake::DOUBLE / total::DOUBLE AS part
FROM (SELECT *, sum(stake) OVER (PARTITION BY block_timestamp, log_index, staking_contract) AS total FROM stakes)
WHERE total != 0
