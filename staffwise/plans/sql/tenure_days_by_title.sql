SELECT t.title, avg(coalesce(e.last_date, a.as_of_date) - e.hire_date) AS avg_tenure_days
FROM typed_employees e
CROSS JOIN as_of a
JOIN typed_titles t ON t.title_id = e.emp_title_id
GROUP BY t.title
