SELECT day AS event_date, coalesce(metadata_device, '') AS device, coalesce(metadata_os, '') AS os,
    coalesce(metadata_browser, '') AS browser,
    count(*) AS event_count,
    count(DISTINCT user_id) AS unique_users,
    count(*) FILTER (kind = 'purchase') AS purchase_count
FROM live_events
GROUP BY ALL
