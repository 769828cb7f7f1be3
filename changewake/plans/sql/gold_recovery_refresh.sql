SELECT * FROM fresh_activity WHERE activity_date BETWEEN DATE '2024-03-24' AND DATE '2024-03-31'
UNION ALL
SELECT * EXCLUDE (_computed_at, _version) FROM current_activity
WHERE activity_date NOT BETWEEN DATE '2024-03-24' AND DATE '2024-03-31'
