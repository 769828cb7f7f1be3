SELECT *
FROM (
    SELECT user_id, full_name, email, is_deleted, _version, false AS from_snapshot FROM user_states
    UNION ALL
    SELECT user_id, full_name, email, 0, epoch_ms(TIMESTAMP '2024-04-11'), true
    FROM source_users
    WHERE updated_at >= TIMESTAMPTZ '2024-04-01 00:00:00Z'
)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY _version DESC, from_snapshot DESC) = 1
