SELECT user_id, metadata_product_id AS product_id,
    CAST(coalesce(sum(metadata_quantity) FILTER (kind = 'add_to_cart'), 0)
        - coalesce(sum(metadata_quantity) FILTER (kind = 'remove_from_cart'), 0) AS BIGINT)
        AS units_left,
    max(happened_at) FILTER (kind = 'add_to_cart') AS last_added_at
FROM live_events AS cart
WHERE metadata_product_id != '' AND NOT EXISTS (
    SELECT * FROM live_events AS later
    WHERE later.kind = 'purchase' AND later.user_id = cart.user_id
        AND later.happened_at >= cart.happened_at)
GROUP BY user_id, product_id
HAVING units_left > 0 AND last_added_at IS NOT NULL
