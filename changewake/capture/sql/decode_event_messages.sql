SELECT partition_id, log_offset,
    sent ->> '_id' AS _id,
    sent ->> 'event_id' AS event_id,
    user_id,
    sent ->> 'event_type' AS event_type,
    CAST(sent ->> 'event_timestamp' AS BIGINT) AS event_timestamp,
    unnest(json_transform(sent, '{
        "metadata_device": "VARCHAR", "metadata_os": "VARCHAR", "metadata_browser": "VARCHAR",
        "metadata_page": "VARCHAR", "metadata_category": "VARCHAR", "metadata_query": "VARCHAR",
        "metadata_results_count": "INTEGER", "metadata_element": "VARCHAR",
        "metadata_product_id": "VARCHAR", "metadata_quantity": "INTEGER",
        "metadata_price": "DOUBLE", "metadata_order_id": "VARCHAR", "metadata_total": "DOUBLE",
        "metadata_items": "INTEGER", "metadata_payment_method": "VARCHAR",
        "metadata_referrer": "VARCHAR", "metadata_campaign": "VARCHAR",
        "metadata_session_duration_minutes": "INTEGER", "metadata_first_visit": "VARCHAR"}')),
    __op, __ts_ms,
    sent ->> '__deleted' AS __deleted
FROM checked_messages
WHERE feed = 'events' AND verdict = 'decoded'
