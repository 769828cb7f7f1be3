WITH members AS (
    SELECT feed, appended_at, body, unnest(list_distinct(json_keys(body))) AS field_name
    FROM topic_messages
)
SELECT feed, field_name,
    CASE json_type(body, '/' || replace(replace(field_name, '~', '~0'), '/', '~1'))
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
        WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number'
    END AS json_type,
    count(*) AS message_count,
    min(appended_at) AS first_seen,
    max(appended_at) AS last_seen,
    field_name IN ('user_id', '__op', '__ts_ms', '__deleted')
        OR feed = 'users'
            AND field_name IN ('full_name', 'email', 'created_at', 'updated_at', '__source_ts_ms')
        OR feed = 'events' AND field_name IN ('_id', 'event_id', 'event_type', 'event_timestamp')
        OR feed = 'events' AND starts_with(field_name, 'metadata_') AND field_name[10:] IN (
            'device', 'os', 'browser', 'page', 'category', 'query', 'results_count', 'element',
            'product_id', 'quantity', 'price', 'order_id', 'total', 'items', 'payment_method',
            'referrer', 'campaign', 'session_duration_minutes', 'first_visit') AS is_known
FROM members
GROUP BY ALL
