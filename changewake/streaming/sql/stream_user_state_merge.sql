SELECT user_id, full_name, email, is_deleted, _version, from_stream
FROM (
    SELECT *, false AS from_stream FROM user_states
    UNION ALL BY NAME
    SELECT *, true AS from_stream FROM topic_user_states
)
QUALIFY row_number() OVER (
    PARTITION BY user_id
    ORDER BY _version DESC, log_offset DESC, partition_id DESC, from_stream DESC) = 1
