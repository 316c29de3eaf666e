-- uses: decoded_logs v1_pools
SELECT block_number, log_index, block_timestamp, transaction_hash, pool, token, event,
       coalesce(input['buyer'], input['provider']) AS caller,
       coalesce(input['eth_sold'], input['eth_bought'], input['eth_amount']) AS eth,
       coalesce(input['tokens_bought'], input['tokens_sold'], input['token_amount']) AS tokens
FROM decoded_logs JOIN v1_pools ON pool = emitter
WHERE event IN ('TokenPurchase', 'EthPurchase', 'AddLiquidity', 'RemoveLiquidity')
