-- uses: protocol_users
WITH RECURSIVE funders AS (
    SELECT to_address AS address, from_address AS funder
    FROM call_traces
    WHERE trace_address IS NULL AND call_type = 'call' AND status = 1 AND value > 0 AND from_address != to_address
      AND block_timestamp < (SELECT cutoff FROM terms) AND to_address IN (FROM protocol_users)
    QUALIFY row_number() OVER (PARTITION BY to_address ORDER BY block_number, from_address) = 1
), links AS (
    SELECT unnest([address, funder]) AS one, unnest([funder, address]) AS other
    FROM (SELECT * FROM funders QUALIFY count(*) OVER (PARTITION BY funder) <= 30)
), reached(address, member) AS (
    SELECT address, address FROM protocol_users
    UNION
    SELECT address, other FROM reached JOIN links ON one = member
)
SELECT address, min(member) AS cluster_id, count(*) AS cluster_users
FROM reached
WHERE member IN (FROM protocol_users)
GROUP BY address
