WITH all_events AS (
    SELECT user_id, kind, happened_at FROM live_events
    UNION ALL
    SELECT user_id, kind, happened_at FROM topic_events
),
all_states AS (
    SELECT user_id, full_name, email, is_deleted
    FROM (
        SELECT *, false AS from_stream FROM user_states
        UNION ALL BY NAME
        SELECT *, true AS from_stream FROM topic_user_states
    )
    QUALIFY row_number() OVER (
        PARTITION BY user_id
        ORDER BY _version DESC, log_offset DESC, partition_id DESC, from_stream DESC) = 1
)
SELECT CAST(happened_at AS DATE) AS activity_date, user_id,
    count(*) AS event_count,
    max(happened_at) AS last_event_timestamp,
    count(*) FILTER (kind = 'page_view') AS page_view_count,
    count(*) FILTER (kind = 'click') AS click_count,
    count(*) FILTER (kind = 'purchase') AS purchase_count,
    count(*) FILTER (kind = 'search') AS search_count,
    count(*) FILTER (kind = 'add_to_cart') AS add_to_cart_count,
    count(*) FILTER (kind = 'login') AS login_count,
    coalesce(full_name, '') AS user_full_name,
    coalesce(email, '') AS user_email,
    1 - coalesce(is_deleted, 0) AS user_is_active
FROM all_events LEFT JOIN all_states USING (user_id)
WHERE activity_date BETWEEN DATE '2024-03-31' AND DATE '2024-04-07'
GROUP BY ALL
UNION ALL
SELECT * EXCLUDE (_computed_at, _version) FROM current_activity
WHERE activity_date NOT BETWEEN DATE '2024-03-31' AND DATE '2024-04-07'
