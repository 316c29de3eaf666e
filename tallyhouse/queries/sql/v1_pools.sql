-- uses: pool_registry
SELECT pool, token0 AS token FROM pool_registry WHERE pool_version = 1
