-- uses: valued_ledger linking_tokens
-- Every pool in every interval between two blocks, with the state that the earlier block left.
WITH intervals AS (
    SELECT block_timestamp AS starts,
           coalesce(lead(block_timestamp) OVER (ORDER BY block_timestamp), block_timestamp) AS ends
    FROM (SELECT DISTINCT block_timestamp FROM valued_ledger)
), pool_states AS (
    SELECT *, lead(block_timestamp, 1, 'infinity') OVER (PARTITION BY pool ORDER BY block_timestamp) AS until
    FROM (
        SELECT * FROM valued_ledger
        QUALIFY row_number() OVER (PARTITION BY pool, block_timestamp ORDER BY log_index DESC, leg DESC) = 1
    )
), token_states AS (
    SELECT * FROM valued_ledger
    QUALIFY row_number() OVER (PARTITION BY linking_token, block_timestamp ORDER BY log_index DESC, leg DESC) = 1
), valued AS (
    SELECT p.pool, p.linking_token, i.starts, i.ends, epoch(i.ends) - epoch(i.starts) AS seconds, p.share_supply,
           t.secondary_tokens, t.price,
           p.hub_balance::DOUBLE + p.linking_balance::DOUBLE * t.price::DOUBLE AS pool_value
    FROM pool_states p
    JOIN intervals i ON i.starts >= p.block_timestamp AND i.starts < p.until
    ASOF JOIN token_states t ON t.linking_token = p.linking_token AND i.starts >= t.block_timestamp
)
SELECT *, CASE WHEN total_value = 0 THEN 0 ELSE seconds * pool_value / total_value END AS reward
FROM (SELECT *, fsum(pool_value) OVER (PARTITION BY starts) AS total_value FROM valued)
