WITH settled_orders AS (
    SELECT * FROM live_events
    WHERE kind = 'purchase' AND metadata_order_id != ''
    QUALIFY row_number() OVER (
        PARTITION BY metadata_order_id
        ORDER BY cdc_operation = 'UPDATE' DESC, log_offset DESC, partition_id DESC) = 1
)
SELECT day AS order_date, coalesce(metadata_payment_method, '') AS payment_method,
    count(*) AS order_count,
    CAST(coalesce(sum(metadata_items), 0) AS BIGINT) AS item_count,
    CAST(sum(amount) AS DOUBLE) + sum(huge_amount) AS revenue
FROM settled_orders
GROUP BY ALL
