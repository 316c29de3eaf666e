SELECT l.*, a.event_name, a.inputs,
       CASE WHEN a.signature IS NULL THEN NULL
            WHEN l.address IS NULL THEN 'no_address'
            WHEN len(l.topics) - 1 != len(list_filter(a.inputs, lambda i: i.is_indexed))
              OR len(l.topics) - 1 != len(list_filter(l.topics[2:], lambda t: regexp_full_match(t, '0x[0-9a-f]{64}')))
              THEN 'bad_topics'
            WHEN l.data IS NULL
              OR NOT regexp_full_match(l.data, '0x([0-9a-f]{64})*')
              OR (length(l.data) - 2) // 64 < len(list_filter(a.inputs, lambda i: NOT i.is_indexed))
              THEN 'bad_data'
       END AS defect
FROM (SELECT *, count(*) AS copies FROM event_logs GROUP BY ALL) l
LEFT JOIN event_abis a ON a.signature = l.topics[1]
