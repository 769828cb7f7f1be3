SELECT * FROM fresh_activity
WHERE activity_date IN (
    SELECT day FROM quarter_days EXCEPT SELECT activity_date FROM stored_activity)
