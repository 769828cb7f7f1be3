SELECT event_id, count(*) AS copies,
    count(DISTINCT (partition_id, log_offset)) AS messages,
    count(DISTINCT _id) AS documents,
    count(DISTINCT (partition_id, log_offset)) FILTER (__op = 'u') AS update_messages,
    min(appended_at) AS first_arrival,
    max(appended_at) AS last_arrival
FROM live_events
WHERE event_id IS NOT NULL
GROUP BY event_id
HAVING count(*) > 1
