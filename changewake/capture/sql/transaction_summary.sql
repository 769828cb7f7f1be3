SELECT txn.id AS transaction_id,
    coalesce(source_info.db_schema, '') AS db_schema,
    coalesce(source_info.db_table, '') AS db_table,
    count(*) AS change_count,
    count(*) FILTER (op = 'c') AS insert_count,
    count(*) FILTER (op = 'u') AS update_count,
    count(*) FILTER (op = 'd') AS delete_count,
    min(capture_seq) AS first_capture_seq,
    max(capture_seq) AS last_capture_seq,
    CAST(epoch_ms(max(source_info.ts_ms)) AS TIMESTAMPTZ) AS committed_at
FROM change_envelopes
WHERE txn.id IS NOT NULL
GROUP BY ALL
