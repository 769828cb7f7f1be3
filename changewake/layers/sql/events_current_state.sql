SELECT _id, event_id, user_id, event_type,
    CAST(epoch_ms(event_timestamp) AS TIMESTAMPTZ) AS event_timestamp,
    metadata_device, metadata_total
FROM event_changes
ANTI JOIN (SELECT _id FROM event_changes WHERE __op = 'd' OR __deleted IN ('true', '1')) USING (_id)
WHERE _id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY _id
    ORDER BY __op IS NOT DISTINCT FROM 'u' DESC, log_offset DESC, partition_id DESC) = 1
