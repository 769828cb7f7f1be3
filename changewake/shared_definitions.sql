-- The cleaned forms of the raw inputs, which the statements in the sql folders build on.
WITH operation_names (__op, operation) AS (
    VALUES ('c', 'INSERT'), ('u', 'UPDATE'), ('d', 'DELETE'), ('r', 'SNAPSHOT')
),
quarter_days AS (
    SELECT CAST(day AS DATE) AS day
    FROM generate_series(DATE '2024-01-01', DATE '2024-03-31', INTERVAL 1 DAY) AS days(day)
),
keyed_events AS (
    SELECT *,
        coalesce(event_id, _id, 'position-' || partition_id || '-' || log_offset) AS stored_id,
        coalesce(event_type, 'unknown') AS kind,
        CAST(epoch_ms(coalesce(event_timestamp, 0)) AS TIMESTAMPTZ) AS happened_at,
        CAST(happened_at AS DATE) AS day,
        CAST(epoch_ms(coalesce(__ts_ms, 0)) AS TIMESTAMPTZ) AS captured_at,
        coalesce(operation, 'UNKNOWN') AS cdc_operation,
        CAST(coalesce(__op = 'd' OR __deleted IN ('true', '1'), false) AS INTEGER) AS is_deleted,
        coalesce(TRY_CAST(CAST(metadata_total AS VARCHAR) AS DECIMAL(27, 2)), 0) AS amount,
        CASE WHEN abs(metadata_total) >= 1e25 THEN metadata_total ELSE 0 END AS huge_amount
    FROM event_changes LEFT JOIN operation_names USING (__op)
    WHERE user_id IS NOT NULL
),
live_events AS (
    SELECT * FROM keyed_events WHERE is_deleted = 0
),
paused_events AS (
    SELECT user_id, happened_at,
        happened_at - lag(happened_at) OVER (PARTITION BY user_id ORDER BY happened_at)
            > INTERVAL 30 MINUTE AS follows_pause
    FROM live_events
),
sessions AS (
    SELECT user_id, min(happened_at) AS session_start, max(happened_at) AS session_end,
        count(*) AS event_count,
        (epoch_ms(session_end) - epoch_ms(session_start)) / 60000 AS duration_minutes
    FROM (
        SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY user_id ORDER BY happened_at)
            AS pauses
        FROM paused_events
    )
    GROUP BY user_id, pauses
),
user_versions AS (
    SELECT partition_id, log_offset, appended_at, user_id,
        user_changes.full_name AS sent_name,
        user_changes.email AS sent_email,
        coalesce(user_changes.full_name, '') AS full_name,
        coalesce(user_changes.email, '') AS email,
        CASE WHEN user_changes.created_at SIMILAR TO '\d{4}-\d\d-\d\d.*' THEN
            date_trunc('millisecond', TRY_CAST(user_changes.created_at AS TIMESTAMPTZ))
        END AS readable_created_at,
        CASE WHEN user_changes.updated_at SIMILAR TO '\d{4}-\d\d-\d\d.*' THEN
            date_trunc('millisecond', TRY_CAST(user_changes.updated_at AS TIMESTAMPTZ))
        END AS readable_updated_at,
        coalesce(readable_created_at, TIMESTAMPTZ 'epoch') AS created_at,
        coalesce(readable_updated_at, TIMESTAMPTZ 'epoch') AS updated_at,
        CAST(coalesce(__op = 'd' OR __deleted = 'true', false) AS INTEGER) AS is_deleted,
        coalesce(operation, 'UNKNOWN') AS last_cdc_operation,
        CAST(epoch_ms(coalesce(__ts_ms, 0)) AS TIMESTAMPTZ) AS last_cdc_timestamp,
        coalesce(__source_ts_ms, __ts_ms, 0) AS _version,
        CAST(epoch_ms(_version) AS TIMESTAMPTZ) AS committed_at
    FROM user_changes LEFT JOIN operation_names USING (__op)
    WHERE user_id IS NOT NULL
),
user_states AS (
    SELECT * FROM user_versions
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY _version DESC, log_offset DESC, partition_id DESC) = 1
),
fresh_activity AS (
    SELECT day AS activity_date, user_id,
        count(*) AS event_count,
        max(happened_at) AS last_event_timestamp,
        count(*) FILTER (kind = 'page_view') AS page_view_count,
        count(*) FILTER (kind = 'click') AS click_count,
        count(*) FILTER (kind = 'purchase') AS purchase_count,
        count(*) FILTER (kind = 'search') AS search_count,
        count(*) FILTER (kind = 'add_to_cart') AS add_to_cart_count,
        count(*) FILTER (kind = 'login') AS login_count,
        coalesce(full_name, '') AS user_full_name,
        coalesce(email, '') AS user_email,
        1 - coalesce(user_states.is_deleted, 0) AS user_is_active
    FROM live_events LEFT JOIN user_states USING (user_id)
    GROUP BY ALL
),
current_activity AS (
    SELECT * FROM stored_activity
    QUALIFY row_number() OVER (PARTITION BY activity_date, user_id ORDER BY _version DESC) = 1
),
topic_messages AS (
    SELECT *,
        CASE WHEN json_valid(msg_value) AND regexp_matches(msg_value, '^\s*\{') THEN msg_value END
            AS body
    FROM (
        SELECT 'users' AS feed, *, ['user_id', '__ts_ms', '__source_ts_ms'] AS long_fields,
            CAST([] AS VARCHAR[]) AS int_fields, CAST([] AS VARCHAR[]) AS double_fields
        FROM user_messages
        UNION ALL
        SELECT 'events', *, ['user_id', 'event_timestamp', '__ts_ms'],
            ['metadata_results_count', 'metadata_quantity', 'metadata_items',
                'metadata_session_duration_minutes'],
            ['metadata_price', 'metadata_total']
        FROM event_messages
    )
),
checked_messages AS (
    SELECT *,
        CASE WHEN coalesce(msg_value, '') = '' THEN 'tombstone'
            WHEN body IS NULL THEN 'not_an_object'
            WHEN len([
                name FOR name IN long_fields || int_fields || double_fields
                IF json_type(body, name) != 'NULL' AND NOT CASE
                    WHEN list_contains(double_fields, name)
                        THEN json_type(body, name) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    WHEN json_type(body, name) NOT IN ('BIGINT', 'UBIGINT') THEN false
                    WHEN list_contains(int_fields, name)
                        THEN TRY_CAST(body ->> name AS INTEGER) IS NOT NULL
                    ELSE TRY_CAST(body ->> name AS BIGINT) IS NOT NULL END
            ]) > 0 THEN 'mistyped'
            ELSE 'decoded'
        END AS verdict,
        CASE WHEN verdict = 'decoded' THEN body END AS sent,
        CAST(sent ->> 'user_id' AS BIGINT) AS user_id,
        sent ->> '__op' AS __op,
        CAST(sent ->> '__ts_ms' AS BIGINT) AS __ts_ms,
        CAST(coalesce(
            __op = 'd' OR (sent ->> '__deleted') = 'true'
                OR feed = 'events' AND (sent ->> '__deleted') = '1',
            false) AS INTEGER) AS is_deleted
    FROM topic_messages
),
topic_user_states AS (
    SELECT *,
        coalesce(sent ->> 'full_name', '') AS full_name,
        coalesce(sent ->> 'email', '') AS email,
        coalesce(CAST(sent ->> '__source_ts_ms' AS BIGINT), __ts_ms, 0) AS _version
    FROM checked_messages
    WHERE feed = 'users' AND user_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY _version DESC, log_offset DESC, partition_id DESC) = 1
),
topic_events AS (
    SELECT *,
        coalesce(sent ->> 'event_type', 'unknown') AS kind,
        CAST(epoch_ms(coalesce(CAST(sent ->> 'event_timestamp' AS BIGINT), 0)) AS TIMESTAMPTZ)
            AS happened_at
    FROM checked_messages
    WHERE feed = 'events' AND user_id IS NOT NULL AND is_deleted = 0
)
