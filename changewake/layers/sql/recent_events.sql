SELECT
    CAST(row_number() OVER (ORDER BY happened_at DESC, log_offset DESC, partition_id DESC)
        AS INTEGER) AS recency_rank,
    partition_id, log_offset, user_id, kind AS event_type, happened_at AS event_timestamp
FROM live_events
QUALIFY recency_rank <= 10
