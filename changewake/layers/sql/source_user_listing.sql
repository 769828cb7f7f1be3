SELECT user_id, full_name, email, created_at, updated_at FROM source_users ORDER BY user_id
