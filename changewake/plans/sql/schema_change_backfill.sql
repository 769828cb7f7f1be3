WITH buckets AS (
    SELECT partition_id, log_offset, sent ->> 'metadata_ab_bucket' AS bucket
    FROM checked_messages
    WHERE feed = 'events' AND json_type(sent, 'metadata_ab_bucket') NOT IN ('ARRAY', 'OBJECT')
)
SELECT partition_id, log_offset, user_id, kind AS event_type, happened_at AS event_timestamp,
    coalesce(bucket, '') AS ab_bucket
FROM (
    SELECT partition_id, log_offset, user_id, kind, happened_at FROM live_events
    UNION ALL
    SELECT partition_id, log_offset, user_id, kind, happened_at FROM topic_events
)
LEFT JOIN buckets USING (partition_id, log_offset)
