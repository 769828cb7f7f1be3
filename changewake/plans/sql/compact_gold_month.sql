SELECT * FROM current_activity WHERE strftime(activity_date, '%Y%m') = '202401'
UNION ALL
SELECT * FROM stored_activity WHERE strftime(activity_date, '%Y%m') != '202401'
