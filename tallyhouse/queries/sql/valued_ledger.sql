-- uses: closed_ledger linking_tokens
WITH sided AS (
    SELECT r.*, t.linking_token,
           CASE WHEN r.kind = 'hub' AND r.token0 = (FROM hub) THEN reserve1_delta
                WHEN t.linking_token = r.token0 THEN reserve0_delta ELSE reserve1_delta END AS side_delta
    FROM closed_ledger r JOIN linking_tokens t USING (pool)
), running AS (
    SELECT *,
           coalesce(-sum(share_delta) FILTER (address = '0x' || repeat('0', 40)) OVER by_pool, 0) AS share_supply,
           sum(hub_delta) OVER by_pool AS coins,
           coalesce(sum(side_delta) FILTER (kind = 'secondary') OVER by_pool, 0) AS tokens,
           coalesce(sum(hub_delta) FILTER (kind = 'hub') OVER by_token, 0)::HUGEINT AS hub_side,
           coalesce(sum(side_delta) FILTER (kind = 'hub') OVER by_token, 0)::HUGEINT AS other_side
    FROM sided
    WINDOW by_pool AS (PARTITION BY pool ORDER BY block_timestamp, log_index, leg),
           by_token AS (PARTITION BY linking_token ORDER BY block_timestamp, log_index, leg)
), shown AS (
    SELECT *, coins * (share_supply != 0)::INTEGER AS hub_balance,
           tokens * (share_supply != 0)::INTEGER AS linking_balance,
           CASE WHEN hub_side < (SELECT price_floor_coins FROM terms) * 1000000000000000000::HUGEINT
                  OR other_side = 0 THEN 0
                ELSE (hub_side * 1000000000 + other_side // 2) // other_side
           END::DECIMAL(38, 0) * 0.000000001 AS price,
           dense_rank() OVER (ORDER BY block_timestamp, log_index) AS step
    FROM running
), after_log AS (
    SELECT pool, step, arg_max(linking_balance, leg) AS linking_balance FROM shown GROUP BY ALL
), token_sums AS (
    -- At each of a token's logs, look up the latest balance of every one of its secondary pools.
    SELECT s.linking_token, s.step, sum(a.linking_balance) AS held
    FROM (SELECT DISTINCT linking_token, step FROM shown) s
    JOIN linking_tokens p ON p.linking_token = s.linking_token AND p.kind = 'secondary'
    ASOF JOIN after_log a ON a.pool = p.pool AND s.step >= a.step
    GROUP BY ALL
)
SELECT block_timestamp, log_index, leg, pool, address, event, linking_token, share_supply, hub_balance, linking_balance,
       coalesce(held, 0) AS secondary_tokens, price, coalesce(held, 0)::DOUBLE * price::DOUBLE AS secondary_value
FROM shown LEFT JOIN token_sums USING (linking_token, step)
