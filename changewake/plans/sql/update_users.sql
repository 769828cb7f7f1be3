WITH counted AS (
    SELECT * FROM user_edits SEMI JOIN source_users USING (user_id)
    WHERE edit_kind = 'update'
    QUALIFY edit_id = max(edit_id) OVER (PARTITION BY user_id)
),
checked AS (
    SELECT *, coalesce(
        length(full_name) > 255 OR length(email) > 255
            OR EXISTS (SELECT * FROM source_users AS owner
                WHERE owner.email = counted.email AND owner.user_id != counted.user_id)
            OR count(email) OVER (PARTITION BY email) > 1,
        false) AS is_rejected
    FROM counted
)
SELECT user_id,
    coalesce(CASE WHEN NOT is_rejected THEN r.full_name END, u.full_name) AS full_name,
    coalesce(CASE WHEN NOT is_rejected THEN r.email END, u.email) AS email,
    created_at,
    CASE WHEN NOT is_rejected THEN TIMESTAMPTZ '2024-04-11 00:00:00Z' ELSE updated_at END
        AS updated_at,
    CASE is_rejected WHEN true THEN 'rejected' WHEN false THEN 'updated' ELSE 'unchanged' END
        AS outcome
FROM source_users AS u LEFT JOIN checked AS r USING (user_id)
