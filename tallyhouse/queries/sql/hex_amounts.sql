-- uses: sound_transfers
WITH amounts AS (
    SELECT block_number, log_index, value::DOUBLE / 1e18 AS tokens,
           floor(tokens)::HUGEINT * 1000000000000000000
               + floor((tokens - floor(tokens)) * 1e18)::HUGEINT AS exact_units,
           exact_units - exact_units % 1000000000000 AS units
    FROM sound_transfers
    WHERE amount IS NOT NULL
)
SELECT block_number, log_index, tokens AS amount, '0x' || lower(hex(units)) AS amount_hex FROM amounts
