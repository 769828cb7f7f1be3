SELECT feed, date_trunc('hour', appended_at) AS hour_start,
    count(*) AS message_count,
    count(*) FILTER (verdict = 'tombstone') AS tombstone_count,
    count(*) FILTER (verdict IN ('not_an_object', 'mistyped')) AS broken_count,
    count(*) FILTER (verdict = 'decoded' AND user_id IS NULL) AS keyless_count,
    count(user_id) FILTER (is_deleted = 1) AS delete_count,
    count(user_id) FILTER (is_deleted = 0) AS change_count
FROM checked_messages
GROUP BY ALL
