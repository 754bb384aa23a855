SELECT d.dept_name,
       count(*) AS headcount,
       count(*) FILTER (WHERE e.left2 = 1) AS leavers,
       count(*) FILTER (WHERE e.left2 = 1) / count(*) AS attrition_rate,
       avg(e.age) AS avg_age,
       avg(e.tenure_years) AS avg_tenure_years,
       (SELECT avg(s.salary) FROM typed_salaries s
         JOIN dept_emp1 x1 ON x1.emp_no = s.emp_no
         JOIN typed_employees x ON x.emp_no = s.emp_no
         JOIN typed_departments xd ON xd.dept_no = x1.dept_no
         WHERE xd.dept_name = d.dept_name) AS avg_salary
FROM enriched e
JOIN dept_emp1 d1 ON d1.emp_no = e.emp_no
JOIN typed_departments d ON d.dept_no = d1.dept_no
GROUP BY d.dept_name
