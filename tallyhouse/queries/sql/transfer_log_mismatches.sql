-- uses: decoded_logs
SELECT block_number, log_index,
       CASE WHEN emitter IS NULL THEN 'no_log'
            WHEN t.token_address IS NULL THEN 'no_transfer' ELSE 'differs' END AS problem,
       coalesce(t.token_address, emitter) AS token_address
FROM (SELECT DISTINCT * FROM token_transfers) t
FULL JOIN (SELECT * FROM decoded_logs WHERE event = 'Transfer') USING (block_number, log_index)
WHERE (t.token_address = emitter AND from_address = input['sender'] AND to_address = input['receiver']
       AND value = input['amount']) IS NOT TRUE
