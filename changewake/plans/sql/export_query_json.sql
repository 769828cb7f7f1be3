SELECT activity_date, user_id, event_count, last_event_timestamp, user_full_name,
    purchase_count / nullif(event_count, 0) AS purchase_share,
    present.user_id IS NOT NULL AS is_current_user,
    email AS current_email
FROM current_activity
LEFT JOIN (FROM user_states WHERE is_deleted = 0) AS present USING (user_id)
