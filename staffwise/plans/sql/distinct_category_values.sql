SELECT 'sex' AS column_name, sex AS value, count(*) AS rows FROM wide GROUP BY sex
UNION ALL SELECT 'last_performance_rating', last_performance_rating, count(*) FROM wide GROUP BY last_performance_rating
UNION ALL SELECT 'title', title, count(*) FROM wide GROUP BY title
UNION ALL SELECT 'dept_name', dept_name, count(*) FROM wide GROUP BY dept_name
