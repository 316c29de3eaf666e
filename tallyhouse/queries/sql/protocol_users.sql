-- uses: contacts
SELECT DISTINCT address FROM contacts WHERE block_timestamp < (SELECT cutoff FROM terms)
