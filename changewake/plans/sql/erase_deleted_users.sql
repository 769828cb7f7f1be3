WITH stored AS (
    SELECT user_id, 'users' AS origin, email, true AS is_live FROM user_versions
    UNION ALL SELECT user_id, 'events', '', is_deleted = 0 FROM keyed_events
    UNION ALL SELECT user_id, 'gold', user_email, true FROM stored_activity
),
marked AS (
    SELECT *, user_id IN (SELECT user_id FROM user_states WHERE is_deleted = 1) AS is_erased
    FROM stored
)
SELECT user_id, is_erased,
    count(*) FILTER (origin = 'users' AND NOT is_erased) AS bronze_user_rows,
    CASE WHEN is_erased THEN 1 ELSE bronze_user_rows END AS silver_user_rows,
    count(*) FILTER (origin = 'events' AND NOT is_erased) AS bronze_event_rows,
    count(*) FILTER (origin = 'events' AND is_live AND NOT is_erased) AS silver_event_rows,
    count(*) FILTER (origin = 'gold' AND NOT is_erased) AS gold_rows,
    count(DISTINCT email) FILTER (email != '' AND NOT is_erased) AS stored_emails
FROM marked
GROUP BY user_id, is_erased
