-- uses: image_fields
WITH sightings AS (
    SELECT field_name, value_type, source_ts_ms < epoch_ms(TIMESTAMP '2025-03-14') AS is_before
    FROM image_fields
    WHERE topic = 'bank.public.transactions' AND value_type IS NOT NULL
)
SELECT field_name, count(*) FILTER (is_before) AS before_count, count(*) FILTER (NOT is_before) AS after_count,
       string_agg(DISTINCT value_type, ',' ORDER BY value_type) FILTER (is_before) AS before_types,
       string_agg(DISTINCT value_type, ',' ORDER BY value_type) FILTER (NOT is_before) AS after_types,
       CASE WHEN before_count = 0 THEN 'added' WHEN after_count = 0 THEN 'removed'
            WHEN before_types <> after_types THEN 'retyped' ELSE 'same' END AS difference,
       difference IN ('removed', 'retyped') AS is_breaking
FROM sightings
GROUP BY field_name
