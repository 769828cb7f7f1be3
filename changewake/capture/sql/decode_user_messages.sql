SELECT partition_id, log_offset, user_id,
    sent ->> 'full_name' AS full_name,
    sent ->> 'email' AS email,
    sent ->> 'created_at' AS created_at,
    sent ->> 'updated_at' AS updated_at,
    __op, __ts_ms,
    CAST(sent ->> '__source_ts_ms' AS BIGINT) AS __source_ts_ms,
    sent ->> '__deleted' AS __deleted
FROM checked_messages
WHERE feed = 'users' AND verdict = 'decoded'
