SELECT user_id,
    CASE WHEN s.user_id IS NULL THEN 'ghost'
        WHEN r.user_id IS NULL THEN 'missing'
        WHEN is_deleted = 1 THEN 'wrongly_deleted'
        ELSE 'differs' END AS drift_kind,
    s.full_name AS source_name, s.email AS source_email,
    r.full_name AS replica_name, r.email AS replica_email
FROM source_users AS s FULL JOIN user_states AS r USING (user_id)
WHERE CASE WHEN s.user_id IS NULL THEN is_deleted = 0
    ELSE (s.full_name, s.email, 0) IS DISTINCT FROM (r.full_name, r.email, is_deleted) END
