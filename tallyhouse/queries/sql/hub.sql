SELECT address AS hub_token FROM known_addresses WHERE address_role = 'hub_token'
