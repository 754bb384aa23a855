SELECT d.dept_name, avg(e.tenure_years) AS tenure
FROM enriched e
JOIN dept_emp1 d1 ON d1.emp_no = e.emp_no
JOIN typed_departments d ON d.dept_no = d1.dept_no
GROUP BY d.dept_name
