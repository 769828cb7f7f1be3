SELECT CAST(session_start AS DATE) AS session_date, count(*) AS session_count,
    CAST(sum(event_count) AS BIGINT) AS event_count,
    avg(duration_minutes) AS avg_duration_minutes,
    max(duration_minutes) AS max_duration_minutes
FROM sessions
GROUP BY session_date
