SELECT user_id, full_name, email, created_at, updated_at, is_deleted, last_cdc_operation,
    last_cdc_timestamp, _version
FROM user_states
