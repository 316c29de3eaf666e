-- uses: sound_transfers
SELECT block_number, log_index, token_address,
       (sum(amount) OVER (PARTITION BY token_address ORDER BY block_timestamp))::DECIMAL(38, 0) AS token_volume,
       count(*) OVER (ORDER BY block_timestamp) AS chain_transfers,
       (lag(amount) OVER (PARTITION BY token_address ORDER BY block_number, log_index))::DECIMAL(38, 0)
           AS previous_value,
       coalesce(epoch(block_timestamp) - epoch(lag(block_timestamp) OVER (ORDER BY block_number, log_index)), 0)::BIGINT
           AS gap_seconds
FROM sound_transfers
WHERE amount IS NOT NULL
