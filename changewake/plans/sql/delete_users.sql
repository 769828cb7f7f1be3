SELECT * FROM source_users AS u
WHERE NOT contains(email, 'burner.test')
    AND NOT EXISTS (SELECT * FROM user_edits WHERE edit_kind = 'delete' AND user_id = u.user_id)
    AND NOT EXISTS (SELECT * FROM user_edits WHERE edit_kind = 'delete' AND email = u.email)
