-- uses: classified_logs protocol_contracts
SELECT coalesce(topics[1], 'none') AS signature, event_name,
       count(*) AS log_count,
       count(event_name) FILTER (defect IS NULL) AS decoded_logs,
       count(contract) AS protocol_logs,
       count(DISTINCT address) AS emitters,
       min(block_number) AS first_block,
       max(block_number) AS last_block
FROM classified_logs LEFT JOIN protocol_contracts ON contract = address
GROUP BY ALL
