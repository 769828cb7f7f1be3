SELECT * FROM fresh_activity
