WITH stale AS (
    SELECT day AS activity_date FROM live_events
    WHERE appended_at >= TIMESTAMPTZ '2024-03-28 02:00:00Z'
)
SELECT * FROM fresh_activity SEMI JOIN stale USING (activity_date)
UNION ALL
SELECT * EXCLUDE (_computed_at, _version) FROM current_activity
ANTI JOIN stale USING (activity_date)
