SELECT
    CAST(row_number() OVER (ORDER BY activity_date DESC, event_count DESC, user_id DESC)
        AS INTEGER) AS recency_rank,
    *
FROM current_activity
QUALIFY recency_rank <= 10
