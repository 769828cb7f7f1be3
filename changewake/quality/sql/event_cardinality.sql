SELECT count(*) AS total_events, count(DISTINCT user_id) AS unique_users,
    count(DISTINCT kind) AS event_types
FROM live_events
