-- uses: staking_credits stake_splits stake_events own_positions
WITH RECURSIVE portions(holder, block_timestamp, log_index, amount, splits) AS (
    SELECT *, 0 FROM staking_credits
    UNION ALL
    SELECT s.staker, block_timestamp, log_index, p.amount * s.part, p.splits + 1
    FROM portions p JOIN stake_splits s USING (block_timestamp, log_index)
    WHERE s.staking_contract = p.holder AND p.splits < 10
)
SELECT address, fsum(reward) AS earnings
FROM (
    SELECT address, reward FROM own_positions
    UNION ALL SELECT staker, 0 FROM stake_events
    UNION ALL SELECT holder, amount FROM portions
    WHERE splits = 10 OR holder NOT IN (SELECT staking_contract FROM stake_events)
)
GROUP BY address
