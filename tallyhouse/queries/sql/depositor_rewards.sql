-- uses: pool_ledger position_credits stake_events protocol_contracts
WITH moves AS (
    SELECT own.address AS custodian, own.pool, own.block_timestamp, own.share_delta,
           CASE WHEN other.address = '0x' || repeat('0', 40) THEN own.address ELSE other.address END AS depositor
    FROM pool_ledger own JOIN pool_ledger other USING (block_timestamp, log_index)
    WHERE own.event = 'Transfer' AND other.leg = -own.leg AND own.address != '0x' || repeat('0', 40)
      AND own.address IN (SELECT to_address FROM call_traces WHERE trace_type = 'create' AND status = 1)
      AND own.address NOT IN (FROM protocol_contracts UNION SELECT staking_contract FROM stake_events)
), credits AS (
    SELECT address AS custodian, pool, block_timestamp, fsum(earned) AS earned
    FROM position_credits WHERE address IN (SELECT custodian FROM moves) GROUP BY ALL
), deposits AS (
    SELECT custodian, pool, c.block_timestamp, depositor, sum(share_delta) AS deposit
    FROM credits c JOIN moves m USING (custodian, pool)
    WHERE m.block_timestamp < c.block_timestamp
    GROUP BY ALL HAVING sum(share_delta) > 0
), parts AS (
    SELECT *, deposit::DOUBLE / (sum(deposit) OVER (PARTITION BY custodian, pool, block_timestamp))::DOUBLE AS part
    FROM deposits
)
SELECT custodian, pool, depositor, coalesce(fsum(reward), 0) AS reward, coalesce(sum(share_delta), 0) AS final_deposit
FROM (
    SELECT * FROM moves
    UNION ALL BY NAME SELECT custodian, pool, custodian AS depositor FROM moves
    UNION ALL BY NAME
    SELECT custodian, pool, coalesce(depositor, custodian) AS depositor, earned * coalesce(part, 1) AS reward
    FROM credits LEFT JOIN parts USING (custodian, pool, block_timestamp)
)
GROUP BY ALL
