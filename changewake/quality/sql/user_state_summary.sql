SELECT count(*) AS total_users,
    count(*) FILTER (is_deleted = 0) AS active_users,
    count(*) FILTER (is_deleted = 1) AS deleted_users
FROM user_states
