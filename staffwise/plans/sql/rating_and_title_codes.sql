SELECT emp_no,
       CAST(CASE last_performance_rating WHEN 'S' THEN 5 WHEN 'A' THEN 4 WHEN 'B' THEN 3 WHEN 'C' THEN 2 ELSE 1 END AS INTEGER) AS rating_code,
       CAST(CASE title WHEN 'Manager' THEN 7 WHEN 'Technique Leader' THEN 6 WHEN 'Senior Engineer' THEN 5
            WHEN 'Engineer' THEN 4 WHEN 'Assistant Engineer' THEN 3 WHEN 'Senior Staff' THEN 2 ELSE 1 END AS INTEGER) AS title_code
FROM wide
