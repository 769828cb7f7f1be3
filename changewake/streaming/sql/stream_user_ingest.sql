WITH timed AS (
    SELECT *, [
        coalesce(
            CASE WHEN text SIMILAR TO '\d{4}-\d\d-\d\d.*'
                THEN date_trunc('millisecond', TRY_CAST(text AS TIMESTAMPTZ)) END,
            TIMESTAMPTZ 'epoch')
        FOR text IN [sent ->> 'created_at', sent ->> 'updated_at']
    ] AS times
    FROM topic_user_states
)
SELECT user_id, full_name, email, times[1] AS created_at, times[2] AS updated_at, is_deleted,
    coalesce(operation, 'UNKNOWN') AS last_cdc_operation,
    CAST(epoch_ms(coalesce(__ts_ms, 0)) AS TIMESTAMPTZ) AS last_cdc_timestamp,
    _version
FROM timed LEFT JOIN operation_names USING (__op)
