WITH source AS (
    SELECT day, count(DISTINCT user_id) AS users, count(*) AS sent FROM live_events GROUP BY day
),
destination AS (
    SELECT activity_date AS day, count(*) AS stored, CAST(sum(event_count) AS BIGINT) AS counted
    FROM current_activity
    GROUP BY day
)
SELECT day AS target_date,
    coalesce(users, 0) AS source_unique_users,
    coalesce(sent, 0) AS source_events,
    coalesce(stored, 0) AS destination_rows,
    coalesce(counted, 0) AS destination_total_events,
    (users IS NULL) = (stored IS NULL) AS validation_passed,
    users IS NOT DISTINCT FROM stored AND sent IS NOT DISTINCT FROM counted AS counts_match
FROM quarter_days FULL JOIN source USING (day) FULL JOIN destination USING (day)
