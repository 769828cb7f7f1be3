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
    1 - coalesce(topic_user_states.is_deleted, 0) AS user_is_active
FROM topic_events LEFT JOIN topic_user_states USING (user_id)
GROUP BY ALL
