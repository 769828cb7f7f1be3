SELECT user_id,
    CASE WHEN _version IS NULL THEN 'unknown_user' ELSE 'after_delete' END AS reason,
    count(*) AS orphan_events, min(happened_at) AS first_orphan, max(happened_at) AS last_orphan
FROM live_events LEFT JOIN user_states USING (user_id)
WHERE _version IS NULL OR user_states.is_deleted = 1 AND happened_at > committed_at
GROUP BY ALL
