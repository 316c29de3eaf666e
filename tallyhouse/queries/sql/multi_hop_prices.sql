-- uses: v2_syncs overflowing_pools hub
WITH RECURSIVE last_syncs AS (
    SELECT pool, token0, token1, reserve0::DOUBLE AS reserve0, reserve1::DOUBLE AS reserve1
    FROM v2_syncs ANTI JOIN overflowing_pools USING (pool)
    WHERE block_timestamp < (SELECT cutoff FROM terms)
    QUALIFY row_number() OVER (PARTITION BY pool ORDER BY block_number DESC, log_index DESC) = 1
), links AS (
    SELECT pool, unnest([token0, token1]) AS near, unnest([token1, token0]) AS far,
           unnest([reserve0, reserve1]) AS near_reserve, unnest([reserve1, reserve0]) AS far_reserve
    FROM last_syncs WHERE reserve0 > 0 AND reserve1 > 0
), priced(token, hops, via_pool, price) USING KEY (token) AS (
    SELECT hub_token, 0, NULL::VARCHAR, 1::DOUBLE FROM hub
    UNION ALL
    SELECT far, hops + 1, pool, near_reserve * price / far_reserve
    FROM priced JOIN links ON near = token
    WHERE far NOT IN (SELECT token FROM recurring.priced)
    QUALIFY row_number() OVER (PARTITION BY far ORDER BY near_reserve * price DESC, pool) = 1
)
SELECT * FROM priced
