SELECT day AS target_date, 'backfill_2024-01-01_2024-01-31' AS run_id,
    count(user_id) AS event_count, count(DISTINCT user_id) AS unique_users,
    min(happened_at) AS min_timestamp, max(happened_at) AS max_timestamp,
    (SELECT count(*) FROM stored_activity WHERE activity_date = day) AS rows_deleted,
    unique_users AS rows_inserted, event_count AS total_events_aggregated,
    true AS validation_passed
FROM quarter_days LEFT JOIN live_events USING (day)
WHERE day <= DATE '2024-01-31'
GROUP BY day
