SELECT
    CAST(row_number() OVER (ORDER BY appended_at DESC, log_offset DESC, partition_id DESC)
        AS INTEGER) AS recency_rank,
    partition_id, log_offset, appended_at, user_id, full_name, email,
    last_cdc_operation AS cdc_operation
FROM user_versions
QUALIFY recency_rank <= 10
