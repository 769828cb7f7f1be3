SELECT count(*) AS gold_rows, CAST(coalesce(sum(event_count), 0) AS BIGINT) AS gold_events,
    min(activity_date) AS gold_min_date, max(activity_date) AS gold_max_date
FROM current_activity
