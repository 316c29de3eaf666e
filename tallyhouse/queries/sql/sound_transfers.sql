SELECT DISTINCT *, CASE WHEN length(ltrim(value, '0')) <= 29 THEN value::HUGEINT END AS amount
FROM token_transfers
WHERE from_address IS NOT NULL AND to_address IS NOT NULL AND regexp_full_match(value, '[0-9]{1,78}')
