WITH day_states AS (
    SELECT day, user_id, is_deleted
    FROM quarter_days LEFT JOIN user_versions ON CAST(committed_at AS DATE) <= day
    QUALIFY row_number() OVER (
        PARTITION BY day, user_id ORDER BY _version DESC, log_offset DESC, partition_id DESC) = 1
)
SELECT day AS state_date, count(user_id) AS total_users,
    count(*) FILTER (is_deleted = 0) AS active_users,
    count(*) FILTER (is_deleted = 1) AS deleted_users
FROM day_states
GROUP BY day
