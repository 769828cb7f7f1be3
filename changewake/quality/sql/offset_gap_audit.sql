WITH deliveries AS (
    SELECT 'users' AS feed, partition_id, log_offset FROM user_changes
    UNION ALL
    SELECT 'events', partition_id, log_offset FROM event_changes
),
steps AS (
    SELECT *,
        log_offset - lag(log_offset) OVER (PARTITION BY feed, partition_id ORDER BY log_offset) - 1
            AS skipped
    FROM deliveries
)
SELECT feed, partition_id, min(log_offset) AS first_offset, max(log_offset) AS last_offset,
    count(*) AS row_count,
    count(*) - count(DISTINCT log_offset) AS repeated_rows,
    CAST(coalesce(sum(skipped) FILTER (skipped > 0), 0) AS BIGINT) AS missing_offsets,
    count(*) FILTER (skipped > 0) AS gap_count,
    greatest(max(skipped), 0) AS longest_gap
FROM steps
GROUP BY ALL
