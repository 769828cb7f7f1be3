SELECT day AS event_date,
    CAST(row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, metadata_page) AS INTEGER)
        AS page_rank,
    metadata_page AS page, count(*) AS view_count, count(DISTINCT user_id) AS unique_users
FROM live_events
WHERE kind = 'page_view' AND metadata_page != ''
GROUP BY day, metadata_page
QUALIFY page_rank <= 10
