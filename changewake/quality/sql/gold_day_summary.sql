SELECT activity_date, count(*) AS row_count, CAST(sum(event_count) AS BIGINT) AS total_events,
    count(DISTINCT user_id) AS unique_users, count(DISTINCT _version) AS version_count
FROM stored_activity
GROUP BY activity_date
