SELECT partition_id, log_offset, user_id, full_name, email, created_at, updated_at, is_deleted,
    last_cdc_operation, last_cdc_timestamp, _version,
    CAST(strftime(created_at, '%Y%m') AS INTEGER) AS created_month
FROM user_versions
