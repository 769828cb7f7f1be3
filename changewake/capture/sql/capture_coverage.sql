SELECT source_info.db, source_info.db_schema, source_info.db_table, source_info.db_collection,
    coalesce(
        source_info.db_schema = 'public' AND source_info.db_table = 'users'
            OR source_info.db = 'commerce' AND source_info.db_collection = 'events',
        false) AS is_published,
    count(*) AS change_count,
    count(*) FILTER (op = 'd') AS delete_count,
    CAST(epoch_ms(max(source_info.ts_ms)) AS TIMESTAMPTZ) AS last_commit
FROM change_envelopes
GROUP BY ALL
