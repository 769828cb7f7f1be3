WITH traffic AS (
    SELECT day, count(DISTINCT user_id) AS users, count(*) AS sent,
        count(*) FILTER (kind = 'page_view') AS views,
        count(*) FILTER (kind = 'purchase') AS purchases,
        sum(amount) FILTER (kind = 'purchase') + sum(huge_amount) FILTER (kind = 'purchase')
            AS revenue
    FROM live_events
    GROUP BY day
),
signups AS (
    SELECT CAST(created_at AS DATE) AS day, count(*) AS joined FROM user_states GROUP BY day
),
lengths AS (
    SELECT CAST(session_start AS DATE) AS day, avg(duration_minutes) AS minutes
    FROM sessions
    GROUP BY day
)
SELECT day AS metric_date,
    coalesce(users, 0) AS total_active_users,
    coalesce(joined, 0) AS new_users,
    coalesce(sent, 0) AS total_events,
    coalesce(views, 0) AS total_page_views,
    coalesce(purchases, 0) AS total_purchases,
    CAST(coalesce(revenue, 0) AS DOUBLE) AS total_revenue,
    coalesce(sent / users, 0) AS avg_events_per_user,
    coalesce(minutes, 0) AS avg_session_duration_minutes
FROM traffic FULL JOIN signups USING (day) LEFT JOIN lengths USING (day)
