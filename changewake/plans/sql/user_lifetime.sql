SELECT user_id, min(day) AS first_seen_date, max(day) AS last_seen_date,
    count(*) AS total_lifetime_events,
    count(*) FILTER (kind = 'purchase') AS total_purchases,
    CAST(coalesce(sum(amount) FILTER (kind = 'purchase'), 0) AS DOUBLE)
        + coalesce(sum(huge_amount) FILTER (kind = 'purchase'), 0) AS total_revenue,
    count(DISTINCT day) AS days_active,
    1 - coalesce(user_states.is_deleted, 0) AS is_active
FROM live_events LEFT JOIN user_states USING (user_id)
GROUP BY ALL
