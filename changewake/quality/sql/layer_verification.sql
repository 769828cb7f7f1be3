SELECT
    (SELECT count(*) FROM user_versions) AS bronze_users,
    (SELECT max(committed_at) FROM user_versions) AS latest_user_change,
    (SELECT count(*) FROM keyed_events) AS bronze_events,
    (SELECT max(happened_at) FROM keyed_events) AS latest_event,
    (SELECT count(*) FROM user_states) AS total_users,
    (SELECT count(*) FROM user_states WHERE is_deleted = 0) AS active_users,
    (SELECT count(*) FROM user_states WHERE is_deleted = 1) AS deleted_users,
    (SELECT count(*) FROM live_events) AS silver_events,
    (SELECT count(DISTINCT user_id) FROM live_events) AS event_users,
    (SELECT count(DISTINCT kind) FROM live_events) AS event_types,
    (SELECT count(*) FROM current_activity) AS gold_rows,
    (SELECT CAST(coalesce(sum(event_count), 0) AS BIGINT) FROM current_activity) AS gold_events,
    (SELECT min(activity_date) FROM current_activity) AS gold_min_date,
    (SELECT max(activity_date) FROM current_activity) AS gold_max_date
