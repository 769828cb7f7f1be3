SELECT partition_id, log_offset, user_id, full_name, email, created_at, updated_at,
    last_cdc_operation AS cdc_operation, last_cdc_timestamp AS cdc_timestamp,
    committed_at AS source_timestamp, is_deleted, _version
FROM user_versions
