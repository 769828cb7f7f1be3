WITH spelled AS (
    SELECT *, struct_pack(*COLUMNS('^metadata_')) AS sent, json_keys(to_json(sent))[:17] AS kept
    FROM keyed_events
)
SELECT partition_id, log_offset, stored_id AS event_id, user_id, kind AS event_type,
    happened_at AS event_timestamp,
    CAST(to_json(map([name[10:] FOR name IN kept], [
        CASE WHEN name[10:] IN ('results_count', 'quantity', 'price', 'total', 'items')
            THEN regexp_replace(
                CAST(CAST(coalesce(to_json(sent) ->> name, '0') AS DECIMAL(38, 6)) AS VARCHAR),
                '\.?0*$', '')
            ELSE coalesce(to_json(sent) ->> name, '')
        END FOR name IN kept
    ])) AS VARCHAR) AS metadata,
    cdc_operation, captured_at AS cdc_timestamp, is_deleted
FROM spelled
