-- uses: protocol_users protocol_contracts
SELECT top.from_address AS address, count(DISTINCT transaction_hash) AS transactions,
       min(top.block_timestamp) AS first_seen, max(top.block_timestamp) AS last_seen
FROM call_traces top JOIN call_traces nested USING (transaction_hash)
WHERE top.trace_address IS NULL AND top.block_timestamp < (SELECT cutoff FROM terms)
  AND nested.trace_address IS NOT NULL AND nested.call_type = 'call' AND nested.to_address IN (FROM protocol_contracts)
  AND top.from_address NOT IN (FROM protocol_users UNION ALL FROM protocol_contracts)
GROUP BY ALL
