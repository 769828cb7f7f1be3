WITH reported AS (
    SELECT day AS metric_date FROM quarter_days UNION SELECT day FROM live_events
)
SELECT metric_date,
    count(DISTINCT user_id) FILTER (day = metric_date) AS users_1d,
    count(DISTINCT user_id) FILTER (day > metric_date - 7) AS users_7d,
    count(DISTINCT user_id) AS users_30d
FROM reported
LEFT JOIN (SELECT DISTINCT day, user_id FROM live_events)
    ON day > metric_date - 30 AND day <= metric_date
GROUP BY metric_date
