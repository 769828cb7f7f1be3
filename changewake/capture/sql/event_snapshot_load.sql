WITH declared (name, kind) AS (
    VALUES ('event_id', 'text'), ('user_id', 'long'), ('event_type', 'text'),
        ('event_timestamp', 'long'), ('metadata_device', 'text'), ('metadata_os', 'text'),
        ('metadata_browser', 'text'), ('metadata_page', 'text'), ('metadata_category', 'text'),
        ('metadata_query', 'text'), ('metadata_results_count', 'int'),
        ('metadata_element', 'text'), ('metadata_product_id', 'text'),
        ('metadata_quantity', 'int'), ('metadata_price', 'double'), ('metadata_order_id', 'text'),
        ('metadata_total', 'double'), ('metadata_items', 'int'),
        ('metadata_payment_method', 'text'), ('metadata_referrer', 'text'),
        ('metadata_campaign', 'text'), ('metadata_session_duration_minutes', 'int'),
        ('metadata_first_visit', 'text')
),
cells AS (
    SELECT doc_id, doc_json, unnest((SELECT list(declared) FROM declared), recursive := true)
    FROM event_documents
    WHERE json_valid(doc_json) AND regexp_matches(doc_json, '^\s*\{')
),
chosen AS (
    SELECT doc_id, name, kind,
        CASE WHEN starts_with(name, 'metadata_') THEN '/metadata/' || name[10:]
            ELSE '/' || name || '/$date' END AS preferred,
        CASE WHEN json_type(doc_json, preferred) != 'NULL' THEN preferred ELSE '/' || name END
            AS pointer,
        json_type(doc_json, pointer) AS sent_type,
        doc_json ->> pointer AS sent_text
    FROM cells
),
usable AS (
    SELECT doc_id, map(list(name), list(sent_text)) AS sent
    FROM chosen
    GROUP BY doc_id
    HAVING bool_and(CASE WHEN sent_text IS NULL OR kind = 'text' THEN true
        WHEN kind = 'double' THEN sent_type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        WHEN sent_type NOT IN ('BIGINT', 'UBIGINT') THEN false
        WHEN kind = 'int' THEN TRY_CAST(sent_text AS INTEGER) IS NOT NULL
        ELSE TRY_CAST(sent_text AS BIGINT) IS NOT NULL END)
)
SELECT doc_id AS _id,
    sent['event_id'] AS event_id,
    CAST(sent['user_id'] AS BIGINT) AS user_id,
    sent['event_type'] AS event_type,
    CAST(sent['event_timestamp'] AS BIGINT) AS event_timestamp,
    sent['metadata_device'] AS metadata_device,
    sent['metadata_os'] AS metadata_os,
    sent['metadata_browser'] AS metadata_browser,
    sent['metadata_page'] AS metadata_page,
    sent['metadata_category'] AS metadata_category,
    sent['metadata_query'] AS metadata_query,
    CAST(sent['metadata_results_count'] AS INTEGER) AS metadata_results_count,
    sent['metadata_element'] AS metadata_element,
    sent['metadata_product_id'] AS metadata_product_id,
    CAST(sent['metadata_quantity'] AS INTEGER) AS metadata_quantity,
    CAST(sent['metadata_price'] AS DOUBLE) AS metadata_price,
    sent['metadata_order_id'] AS metadata_order_id,
    CAST(sent['metadata_total'] AS DOUBLE) AS metadata_total,
    CAST(sent['metadata_items'] AS INTEGER) AS metadata_items,
    sent['metadata_payment_method'] AS metadata_payment_method,
    sent['metadata_referrer'] AS metadata_referrer,
    sent['metadata_campaign'] AS metadata_campaign,
    CAST(sent['metadata_session_duration_minutes'] AS INTEGER)
        AS metadata_session_duration_minutes,
    sent['metadata_first_visit'] AS metadata_first_visit,
    'r' AS __op,
    epoch_ms(TIMESTAMP '2024-01-01') AS __ts_ms,
    'false' AS __deleted
FROM usable
