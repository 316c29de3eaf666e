-- uses: pool_rewards holding_spells overflowing_pools valued_ledger
SELECT pool, kind,
       CASE WHEN pool IN (SELECT pool FROM overflowing_pools) THEN 'overflow'
            WHEN pool IN (SELECT pool FROM valued_ledger GROUP BY pool, block_timestamp
                          HAVING arg_max(linking_balance, (log_index, leg)) != 0) THEN 'no_price'
            ELSE 'no_reserve' END AS cause,
       count(DISTINCT address) AS holders, sum(held_seconds)::BIGINT AS held_seconds
FROM pool_rewards JOIN holding_spells USING (pool)
WHERE reward = 0
GROUP BY pool, kind
