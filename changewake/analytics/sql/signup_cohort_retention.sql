WITH members AS (
    SELECT user_id, CAST(date_trunc('week', readable_created_at) AS DATE) AS cohort_week,
        count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM user_states
    WHERE readable_created_at IS NOT NULL
)
SELECT cohort_week, CAST((day - cohort_week) // 7 AS INTEGER) AS week_number, cohort_size,
    count(DISTINCT user_id) AS active_users,
    active_users / cohort_size AS retention
FROM members JOIN live_events USING (user_id)
WHERE day >= cohort_week
GROUP BY cohort_week, week_number, cohort_size
