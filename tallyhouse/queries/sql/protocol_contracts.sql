-- uses: pool_registry
SELECT pool AS contract FROM pool_registry
UNION
SELECT address FROM known_addresses WHERE address_role IN ('router', 'v1_factory', 'v2_factory')
