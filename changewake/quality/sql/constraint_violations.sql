WITH live_users AS (
    SELECT CAST(user_id AS VARCHAR) AS id, * FROM user_states WHERE is_deleted = 0
)
SELECT 'email_unique' AS rule_name, sent_email AS offender, count(*) AS row_count
FROM live_users WHERE sent_email IS NOT NULL GROUP BY sent_email HAVING count(*) > 1
UNION ALL
SELECT 'event_id_unique', event_id, count(*)
FROM live_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
UNION ALL SELECT 'full_name_required', id, 1 FROM live_users WHERE sent_name IS NULL
UNION ALL SELECT 'email_required', id, 1 FROM live_users WHERE sent_email IS NULL
UNION ALL SELECT 'full_name_length', id, 1 FROM live_users WHERE length(sent_name) > 255
UNION ALL SELECT 'email_length', id, 1 FROM live_users WHERE length(sent_email) > 255
