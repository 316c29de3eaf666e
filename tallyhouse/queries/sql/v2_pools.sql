-- uses: pool_registry
SELECT pool, token0, token1 FROM pool_registry WHERE pool_version = 2
