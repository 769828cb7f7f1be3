SELECT feed, partition_id, log_offset >> 16 AS block_number,
    count(*) AS message_count,
    count(*) FILTER (verdict IN ('not_an_object', 'mistyped')) AS broken_count,
    min(log_offset) FILTER (verdict IN ('not_an_object', 'mistyped')) AS first_broken_offset,
    broken_count > 100 AS over_budget
FROM checked_messages
GROUP BY feed, partition_id, block_number
