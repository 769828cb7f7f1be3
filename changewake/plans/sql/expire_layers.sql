WITH dated AS (
    SELECT 'bronze_users' AS table_name, CAST(committed_at AS DATE) AS day, day + 90 AS expiry
    FROM user_versions
    UNION ALL SELECT 'bronze_events', day, day + 365 FROM keyed_events
    UNION ALL SELECT 'silver_events', day, CAST(day + INTERVAL 2 YEAR AS DATE) FROM live_events
    UNION ALL
    SELECT 'activity_staging', CAST(_computed_at AS DATE) AS day, day + 7 FROM stored_activity
),
runs AS (
    SELECT unnest(['bronze_users', 'bronze_events', 'silver_events', 'activity_staging'])
        AS table_name, *
    FROM (
        VALUES (DATE '-infinity', DATE '2024-04-01'), (DATE '2024-04-01', DATE '2024-05-15'),
            (DATE '2024-05-15', DATE '2025-02-15'), (DATE '2025-02-15', DATE '2026-02-28')
    ) AS schedule(previous_run, as_of)
)
SELECT table_name, as_of,
    count(*) FILTER (expiry > previous_run AND expiry <= as_of) AS rows_expired,
    count(*) FILTER (expiry > as_of) AS rows_kept,
    min(day) FILTER (expiry > as_of) AS oldest_kept
FROM runs LEFT JOIN dated USING (table_name)
GROUP BY ALL
