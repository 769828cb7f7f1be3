SELECT metadata_product_id AS product_id,
    count(*) FILTER (kind = 'click') AS click_count,
    count(*) FILTER (kind = 'add_to_cart') AS add_to_cart_count,
    count(*) FILTER (kind = 'remove_from_cart') AS remove_from_cart_count,
    count(*) FILTER (kind = 'purchase') AS purchase_count,
    count(DISTINCT user_id) AS unique_users,
    CAST(coalesce(sum(metadata_quantity) FILTER (kind = 'add_to_cart'), 0) AS BIGINT)
        AS units_added,
    CAST(coalesce(
        sum(metadata_quantity * TRY_CAST(CAST(metadata_price AS VARCHAR) AS DECIMAL(27, 2)))
            FILTER (kind = 'add_to_cart'),
        0) AS DOUBLE)
    + coalesce(
        sum(metadata_quantity * metadata_price)
            FILTER (kind = 'add_to_cart' AND abs(metadata_price) >= 1e25),
        0) AS cart_value
FROM live_events
WHERE metadata_product_id != ''
GROUP BY ALL
