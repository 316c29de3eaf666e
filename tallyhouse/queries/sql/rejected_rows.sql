-- uses: classified_logs share_transfers sound_transfers
SELECT 'event_logs' AS table_name, block_number, log_index, defect AS reason, copies
FROM classified_logs WHERE defect IS NOT NULL
UNION ALL
SELECT 'token_transfers', block_number, log_index,
       CASE WHEN t.from_address IS NULL OR t.to_address IS NULL THEN 'no_address'
            WHEN s.value IS NULL THEN 'bad_value' ELSE 'oversized_shares' END,
       count(*)
FROM token_transfers t
LEFT JOIN sound_transfers s USING (block_number, log_index)
LEFT JOIN share_transfers p USING (block_number, log_index)
WHERE s.value IS NULL OR (p.pool IS NOT NULL AND p.shares IS NULL)
GROUP BY ALL
