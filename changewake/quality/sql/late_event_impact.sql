WITH timed AS (
    SELECT *, appended_at >= CAST(day AS TIMESTAMPTZ) + INTERVAL 26 HOUR AS is_late FROM live_events
)
SELECT day AS event_date, count(*) AS event_count,
    count(*) FILTER (is_late) AS late_events,
    count(DISTINCT user_id) FILTER (is_late) AS affected_users,
    count(DISTINCT user_id) - count(DISTINCT user_id) FILTER (NOT is_late) AS missed_users,
    count(*) FILTER (CAST(appended_at AS DATE) > day + 7) AS beyond_lookback
FROM timed
GROUP BY day
