SELECT partition_id, log_offset,
    coalesce(sent ->> 'event_id', sent ->> '_id', 'position-' || partition_id || '-' || log_offset)
        AS event_id,
    user_id, kind AS event_type, happened_at AS event_timestamp,
    CAST(happened_at AS DATE) AS event_date,
    coalesce(sent ->> 'metadata_device', '') AS device,
    coalesce(sent ->> 'metadata_os', '') AS os,
    coalesce(sent ->> 'metadata_browser', '') AS browser,
    coalesce(sent ->> 'metadata_page', '') AS page,
    coalesce(sent ->> 'metadata_product_id', '') AS product_id,
    coalesce(sent ->> 'metadata_order_id', '') AS order_id,
    coalesce(operation, 'UNKNOWN') AS cdc_operation,
    CAST(epoch_ms(coalesce(__ts_ms, 0)) AS TIMESTAMPTZ) AS cdc_timestamp
FROM topic_events LEFT JOIN operation_names USING (__op)
