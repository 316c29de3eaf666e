-- uses: sound_transfers
WITH RECURSIVE edges AS (
    SELECT *, count(*) OVER (PARTITION BY from_address) AS degree
    FROM (
        SELECT DISTINCT from_address, to_address FROM sound_transfers
        WHERE block_timestamp < (SELECT cutoff FROM terms) AND from_address != to_address
          AND '0x' || repeat('0', 40) NOT IN (from_address, to_address)
    )
), nodes AS (
    SELECT from_address AS address FROM edges UNION SELECT to_address FROM edges
), scores(step, address, score) AS (
    SELECT 0, address, 1 / count(*) OVER () FROM nodes
    UNION ALL
    SELECT step + 1, address,
           (0.15 + 0.85 * sum(CASE WHEN address IN (SELECT from_address FROM edges) THEN 0 ELSE score END) OVER ())
               / count(*) OVER () + 0.85 * coalesce(received, 0)
    FROM scores
    LEFT JOIN (
        SELECT to_address, sum(score / degree) AS received FROM scores JOIN edges ON from_address = address GROUP BY ALL
    ) ON to_address = address
    WHERE step < 10
)
SELECT address, score FROM scores WHERE step = 10
