SELECT partition_id, log_offset, user_id, happened_at AS event_timestamp,
    coalesce(COLUMNS('^metadata_(device|product_id|order_id)$'), '') AS '\1'
FROM live_events
WHERE day BETWEEN DATE '2024-01-01' AND DATE '2024-01-31' AND kind = 'purchase'
