SELECT partition_id, log_offset, stored_id AS event_id, user_id, kind AS event_type,
    happened_at AS event_timestamp, day AS event_date,
    coalesce(COLUMNS('^metadata_(device|os|browser|page|product_id|order_id)$'), '') AS '\1',
    cdc_operation, captured_at AS cdc_timestamp
FROM live_events
