WITH first_signups AS (
    SELECT * FROM live_events
    WHERE kind = 'signup'
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY happened_at, log_offset, partition_id) = 1
)
SELECT coalesce(s.metadata_referrer, '') AS referrer, coalesce(s.metadata_campaign, '') AS campaign,
    count(DISTINCT s.user_id) AS signups,
    count(DISTINCT p.user_id) AS buyers,
    count(p.user_id) AS purchase_count,
    CAST(coalesce(sum(p.amount) + sum(p.huge_amount), 0) AS DOUBLE) AS revenue
FROM first_signups AS s
LEFT JOIN (SELECT * FROM live_events WHERE kind = 'purchase') AS p
    ON p.user_id = s.user_id AND p.happened_at >= s.happened_at
GROUP BY ALL
