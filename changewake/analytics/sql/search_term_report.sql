SELECT trim(regexp_replace(lower(metadata_query), '[ \t\r\n]+', ' ', 'g'), ' ') AS search_term,
    count(*) AS search_count,
    count(DISTINCT user_id) AS unique_users,
    count(*) FILTER (metadata_results_count = 0) AS zero_result_count,
    avg(metadata_results_count) AS avg_results
FROM live_events
WHERE kind = 'search' AND search_term != ''
GROUP BY search_term
