-- uses: classified_logs
WITH fields AS (
    SELECT *, unnest(inputs) AS field, generate_subscripts(inputs, 1) AS place
    FROM classified_logs
    WHERE event_name IS NOT NULL AND defect IS NULL
), words AS (
    SELECT block_number, log_index, address, event_name, data, field,
           len(list_filter(inputs[1:place], lambda i: i.is_indexed = field.is_indexed)) AS nth,
           CASE WHEN field.is_indexed THEN topics[nth + 1][3:] ELSE substr(data, 3 + 64 * (nth - 1), 64) END AS word
    FROM fields
), spans AS (
    SELECT *,
           TRY_CAST('0x' || word AS INTEGER)::BIGINT AS start,
           CASE WHEN 2 + 2 * start + 64 <= length(data)
                THEN TRY_CAST('0x' || substr(data, 3 + 2 * start, 64) AS INTEGER)::BIGINT END AS size
    FROM words
)
SELECT block_number, log_index, address, event_name, field.input_name AS input_name,
       CASE WHEN field.input_type = 'address' THEN '0x' || word[25:]
            WHEN field.input_type = 'bytes' THEN
                CASE WHEN 2 + 2 * start + 64 + 2 * size <= length(data)
                     THEN '0x' || substr(data, 3 + 2 * start + 64, 2 * size) END
            WHEN word[1:32] = repeat('0', 32) THEN ('0x' || word[33:])::UHUGEINT::VARCHAR
            -- The upper half of the word is doubled 128 times.
            ELSE (list_reduce(list_transform(range(129), lambda i: ('0x' || word[1:32])::UHUGEINT::VARCHAR),
                              lambda n, i: (n::BIGNUM + n::BIGNUM)::VARCHAR)::BIGNUM
                  + ('0x' || word[33:])::UHUGEINT::VARCHAR::BIGNUM)::VARCHAR
       END AS input_value
FROM spans
