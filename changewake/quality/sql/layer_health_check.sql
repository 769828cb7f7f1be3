SELECT *, row_count > 0 AS has_rows
FROM (
    SELECT 'bronze_users' AS table_name, count(*) AS row_count FROM user_versions
    UNION ALL SELECT 'bronze_events', count(*) FROM keyed_events
    UNION ALL SELECT 'silver_users', count(*) FROM user_states
    UNION ALL SELECT 'silver_events', count(*) FROM live_events
    UNION ALL SELECT 'gold_user_activity', count(*) FROM current_activity
)
