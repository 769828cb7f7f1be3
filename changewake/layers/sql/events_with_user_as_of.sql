WITH settled AS (
    SELECT * FROM user_versions
    QUALIFY row_number() OVER (
        PARTITION BY user_id, _version ORDER BY log_offset DESC, partition_id DESC) = 1
)
SELECT e.partition_id, e.log_offset, e.user_id, happened_at AS event_timestamp,
    CASE u.is_deleted WHEN 0 THEN 'active' WHEN 1 THEN 'deleted' ELSE 'unknown' END AS user_status,
    coalesce(email, '') AS user_email,
    _version AS user_version
FROM live_events AS e
ASOF LEFT JOIN settled AS u ON e.user_id = u.user_id AND happened_at >= committed_at
