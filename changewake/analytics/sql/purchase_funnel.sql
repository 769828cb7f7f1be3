WITH viewed AS (
    SELECT day, user_id, kind, happened_at,
        min(happened_at) FILTER (kind = 'page_view') OVER (PARTITION BY day, user_id) AS first_view
    FROM live_events
),
carted AS (
    SELECT *,
        min(happened_at) FILTER (kind = 'add_to_cart' AND happened_at > first_view)
            OVER (PARTITION BY day, user_id) AS first_add
    FROM viewed
)
SELECT day AS event_date, count(DISTINCT user_id) AS active_users,
    count(DISTINCT user_id) FILTER (first_view IS NOT NULL) AS viewers,
    count(DISTINCT user_id) FILTER (first_add IS NOT NULL) AS cart_users,
    count(DISTINCT user_id) FILTER (kind = 'purchase' AND happened_at > first_add) AS buyers
FROM carted
GROUP BY day
