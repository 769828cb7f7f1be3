SELECT *,
    CAST(floor((epoch_us(TIMESTAMPTZ '2024-04-01 02:00:00Z') - epoch_us(latest_arrival)) / 1e6)
        AS BIGINT) AS lag_seconds
FROM (
    SELECT 'bronze_users' AS table_name, count(*) AS row_count, max(committed_at) AS latest_data,
        max(appended_at) AS latest_arrival
    FROM user_versions
    UNION ALL
    SELECT 'bronze_events', count(*), max(happened_at), max(appended_at) FROM keyed_events
    UNION ALL
    SELECT 'gold_user_activity', count(*), max(last_event_timestamp), max(_computed_at)
    FROM stored_activity
)
