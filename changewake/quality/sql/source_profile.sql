SELECT day AS target_date, count(user_id) AS event_count, count(DISTINCT user_id) AS unique_users,
    min(happened_at) AS min_timestamp, max(happened_at) AS max_timestamp,
    (SELECT count(DISTINCT user_id) FROM user_changes) AS total_users_in_system,
    count(user_id) > 0 AS has_data
FROM quarter_days FULL JOIN live_events USING (day)
GROUP BY day
