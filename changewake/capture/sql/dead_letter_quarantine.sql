SELECT CASE feed WHEN 'users' THEN 'dlq.postgres.users' ELSE 'dlq.mongo.events' END
        AS dead_letter_topic,
    partition_id, log_offset, msg_key, msg_value, verdict AS reason
FROM checked_messages
WHERE verdict IN ('not_an_object', 'mistyped')
