-- uses: decoded_logs pool_ledger
-- Stake events, still with those of the excluded contract.
SELECT block_number, log_index, block_timestamp, event,
       CASE WHEN event LIKE 'Front%' THEN vault_address ELSE emitter END AS staking_contract,
       input['user'] AS staker,
       (CASE WHEN event IN ('Withdrawn', 'FrontUnstaked') THEN '-' ELSE '' END || input['amount'])::DECIMAL(38, 0)
           AS stake_delta,
       event NOT LIKE 'Front%' AND address_role IS NOT DISTINCT FROM 'excluded_staking' AS is_excluded
FROM decoded_logs LEFT JOIN known_addresses ON address = emitter
WHERE block_timestamp < (SELECT cutoff FROM terms)
  AND length(input['amount']) <= 29
  AND (event IN ('Staked', 'Withdrawn') AND emitter IN (SELECT address FROM pool_ledger WHERE event = 'Transfer')
       OR event IN ('FrontStaked', 'FrontUnstaked') AND address_role = 'staking_front')
