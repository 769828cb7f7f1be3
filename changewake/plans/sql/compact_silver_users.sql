SELECT user_id, partition_id, log_offset, full_name, email, is_deleted, _version FROM user_states
