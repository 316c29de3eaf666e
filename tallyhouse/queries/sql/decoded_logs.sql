-- uses: decoded_fields classified_logs
SELECT block_number, log_index, l.block_timestamp, l.transaction_hash, l.address AS emitter, l.event_name AS event,
       map(list(f.input_name), list(f.input_value)) AS input
FROM decoded_fields f JOIN classified_logs l USING (block_number, log_index)
GROUP BY ALL
