-- uses: contacts
SELECT address, count(*) FILTER (kind = 'call') AS calls, count(*) FILTER (status = 0) AS failed_calls,
       count(*) FILTER (kind = 'transfer') AS transfers, count(DISTINCT to_address) AS contracts,
       min(block_timestamp) AS first_contact, max(block_timestamp) AS last_contact,
       transfers = 0 AND failed_calls = calls AS failed_only
FROM contacts
WHERE block_timestamp < (SELECT cutoff FROM terms)
GROUP BY address
