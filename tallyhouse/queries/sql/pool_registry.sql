-- uses: decoded_logs
SELECT coalesce(input['exchange'], input['pair']) AS pool,
       CASE event WHEN 'NewExchange' THEN 1 ELSE 2 END AS pool_version,
       coalesce(input['token'], input['token0']) AS token0,
       input['token1'] AS token1,
       block_number AS created_block,
       block_timestamp AS created
FROM decoded_logs JOIN known_addresses ON address = emitter
WHERE (event = 'NewExchange' AND address_role = 'v1_factory') OR (event = 'PairCreated' AND address_role = 'v2_factory')
QUALIFY row_number() OVER (PARTITION BY pool ORDER BY block_number, log_index) = 1
