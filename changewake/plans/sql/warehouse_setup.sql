SELECT user_id, email, count(activity_date) AS active_days,
    CAST(coalesce(sum(event_count), 0) AS BIGINT) AS total_events,
    max(activity_date) AS last_activity_date
FROM user_states LEFT JOIN current_activity USING (user_id)
WHERE is_deleted = 0
GROUP BY ALL
