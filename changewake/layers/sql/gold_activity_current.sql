SELECT * FROM current_activity
