-- uses: staker_rewards stake_events position_credits
WITH credits AS (
    SELECT address, earned, epoch(block_timestamp) AS ends,
           lag(ends) OVER (PARTITION BY pool, address ORDER BY block_timestamp, log_index, leg) AS starts
    FROM position_credits
), periods AS (
    SELECT staking_contract, epoch(block_timestamp) AS opens,
           lead(epoch(block_timestamp), 1, 1e12) OVER so_far AS closes, sum(sum(stake_delta)) OVER so_far AS total
    FROM stake_events
    GROUP BY staking_contract, block_timestamp
    WINDOW so_far AS (PARTITION BY staking_contract ORDER BY block_timestamp)
), yields AS (
    SELECT staking_contract, opens,
           fsum(earned * (least(ends, closes) - greatest(starts, opens)) / (ends - starts)) / total::DOUBLE AS gain
    FROM periods JOIN credits ON address = staking_contract AND starts < closes AND ends > opens
    WHERE total != 0 AND starts < ends
    GROUP BY staking_contract, opens, total
), gains AS (
    SELECT staking_contract, staker, gain * sum(stake_delta)::DOUBLE AS gained
    FROM yields JOIN stake_events USING (staking_contract)
    WHERE epoch(block_timestamp) <= opens
    GROUP BY staking_contract, staker, opens, gain
)
SELECT staking_contract, staker, reward, coalesce(fsum(gained), 0) AS timed_reward
FROM staker_rewards LEFT JOIN gains USING (staking_contract, staker)
GROUP BY ALL
