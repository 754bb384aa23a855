SELECT dept_name, rank, emp_no, last_name, first_name, salary FROM (
    SELECT d.dept_name, e.emp_no, e.last_name, e.first_name, p.salary,
           CAST(row_number() OVER (PARTITION BY d.dept_name ORDER BY p.salary DESC, e.emp_no) AS INTEGER) AS rank
    FROM typed_employees e
    JOIN dept_emp1 d1 ON d1.emp_no = e.emp_no
    JOIN typed_departments d ON d.dept_no = d1.dept_no
    JOIN (SELECT emp_no, max(salary) AS salary FROM typed_salaries GROUP BY emp_no) p ON p.emp_no = e.emp_no
) WHERE rank <= 10
