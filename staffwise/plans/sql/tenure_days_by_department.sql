SELECT d.dept_name, avg(coalesce(e.last_date, a.as_of_date) - e.hire_date) AS avg_tenure_days
FROM typed_employees e
CROSS JOIN as_of a
JOIN typed_dept_emp de ON de.emp_no = e.emp_no
JOIN typed_departments d ON d.dept_no = de.dept_no
GROUP BY d.dept_name
