WITH parsed AS (
    SELECT doc_id,
        CASE WHEN json_valid(doc_json) AND regexp_matches(doc_json, '^\s*\{') THEN doc_json
            ELSE '{}' END AS doc
    FROM event_documents
),
checked AS (
    SELECT doc_id, concat_ws(',',
        CASE WHEN json_type(doc, '/event_id') IS NULL THEN 'event_id:missing'
            WHEN json_type(doc, '/event_id') != 'VARCHAR' THEN 'event_id:type' END,
        CASE WHEN json_type(doc, '/event_timestamp') IS NULL THEN 'event_timestamp:missing'
            WHEN json_type(doc, '/event_timestamp/$date') IN ('BIGINT', 'UBIGINT') THEN NULL
            ELSE 'event_timestamp:type' END,
        CASE WHEN json_type(doc, '/event_type') IS NULL THEN 'event_type:missing'
            WHEN json_type(doc, '/event_type') != 'VARCHAR' THEN 'event_type:type'
            WHEN (doc ->> 'event_type') NOT IN ('page_view', 'click', 'purchase', 'add_to_cart',
                'remove_from_cart', 'search', 'login', 'logout', 'signup')
                THEN 'event_type:enum' END,
        CASE WHEN json_type(doc, '/metadata') != 'OBJECT' THEN 'metadata:type' END,
        CASE WHEN json_type(doc, '/user_id') IS NULL THEN 'user_id:missing'
            WHEN json_type(doc, '/user_id') NOT IN ('BIGINT', 'UBIGINT')
                OR TRY_CAST(doc ->> 'user_id' AS BIGINT) IS NULL THEN 'user_id:type' END
    ) AS violations
    FROM parsed
)
SELECT doc_id, violations = '' AS is_valid, violations FROM checked
