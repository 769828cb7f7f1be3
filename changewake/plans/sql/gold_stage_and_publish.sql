SELECT * FROM fresh_activity WHERE activity_date BETWEEN DATE '2024-02-01' AND DATE '2024-02-29'
