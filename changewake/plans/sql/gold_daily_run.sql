SELECT * FROM fresh_activity WHERE activity_date = DATE '2024-01-15'
UNION ALL
SELECT * EXCLUDE (_computed_at, _version) FROM current_activity
WHERE activity_date != DATE '2024-01-15'
