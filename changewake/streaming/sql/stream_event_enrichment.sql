SELECT e.partition_id, e.log_offset, user_id, kind AS event_type, happened_at AS event_timestamp,
    coalesce(full_name, '') AS user_full_name,
    coalesce(email, '') AS user_email,
    1 - coalesce(u.is_deleted, 0) AS user_is_active
FROM live_events AS e LEFT JOIN user_states AS u USING (user_id)
