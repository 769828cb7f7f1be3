SELECT day AS activity_date, user_id, count(*) AS total_events,
    count(DISTINCT kind) AS distinct_event_types
FROM live_events
GROUP BY ALL
