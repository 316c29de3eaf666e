-- uses: address_payouts classified_logs
SELECT p.*, created,
       (SELECT count(*) FROM classified_logs l
        WHERE l.address = p.address AND l.block_timestamp < (SELECT cutoff FROM terms)) AS emitted_logs
FROM address_payouts p
JOIN (
    SELECT to_address, min(block_timestamp) AS created
    FROM call_traces WHERE trace_type = 'create' AND status = 1 GROUP BY ALL
) ON to_address = p.address
