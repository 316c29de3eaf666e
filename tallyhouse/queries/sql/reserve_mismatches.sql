-- uses: v2_syncs sound_transfers
WITH sides AS (
    SELECT block_number, log_index, block_timestamp, pool, unnest([0, 1]) AS side,
           unnest([token0, token1]) AS token, unnest([reserve0, reserve1]) AS reserve
    FROM v2_syncs
), flows AS (
    SELECT block_number, log_index, token_address, unnest([from_address, to_address]) AS address,
           unnest(['-' || value, value]) AS delta
    FROM sound_transfers WHERE ltrim(value, '0') != ''
), balanced AS (
    SELECT s.*, coalesce(sum(delta::BIGNUM), 0::BIGNUM) AS balance
    FROM sides s
    LEFT JOIN flows f ON f.address = pool AND f.token_address = token
                     AND (f.block_number, f.log_index) < (s.block_number, s.log_index)
    GROUP BY ALL
), compared AS (
    SELECT *, (reserve::BIGNUM - balance)::VARCHAR AS gap, ltrim(gap, '-') AS size FROM balanced
), summaries AS (
    SELECT pool, side, token, count(*) AS syncs, count(*) FILTER (size != '0') AS mismatches,
           count(*) FILTER (size != '0' AND size = gap) AS unbacked,
           min(block_timestamp) FILTER (size != '0') AS first_mismatch,
           arg_max(size, lpad(size, 100, '0')) AS largest_gap,
           arg_max(reserve, (block_number, log_index)) AS last_reserve,
           regexp_replace(arg_max(balance::VARCHAR, (block_number, log_index)), '^-0$', '0') AS last_balance
    FROM compared GROUP BY ALL
)
SELECT *, sum(mismatches) OVER (PARTITION BY pool) = 0 AS trusted FROM summaries
