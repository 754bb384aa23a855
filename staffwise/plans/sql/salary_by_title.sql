SELECT t.title, avg(s.salary) AS avg_salary, max(s.salary) AS max_salary, min(s.salary) AS min_salary
FROM typed_employees e
JOIN typed_salaries s ON s.emp_no = e.emp_no
JOIN typed_titles t ON t.title_id = e.emp_title_id
GROUP BY t.title
