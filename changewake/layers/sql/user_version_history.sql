WITH settled AS (
    SELECT * FROM user_versions
    QUALIFY row_number() OVER (
        PARTITION BY user_id, _version ORDER BY log_offset DESC, partition_id DESC) = 1
),
changed AS (
    SELECT * FROM settled
    QUALIFY (full_name, email, is_deleted) IS DISTINCT FROM
        lag((full_name, email, is_deleted)) OVER (PARTITION BY user_id ORDER BY _version)
)
SELECT user_id, committed_at AS valid_from,
    lead(committed_at) OVER (PARTITION BY user_id ORDER BY _version) AS valid_to,
    full_name, email, is_deleted, valid_to IS NULL AS is_current
FROM changed
