WITH m AS (
    SELECT dept_no, count(DISTINCT emp_no) AS managers FROM typed_dept_manager
    WHERE emp_no IN (SELECT emp_no FROM typed_employees) GROUP BY dept_no
),
h AS (
    SELECT d1.dept_no, count(*) AS headcount FROM typed_employees e
    JOIN dept_emp1 d1 ON d1.emp_no = e.emp_no GROUP BY d1.dept_no
)
SELECT d.dept_no, d.dept_name, coalesce(m.managers, 0) AS managers, coalesce(h.headcount, 0) AS headcount,
       CASE WHEN coalesce(m.managers, 0) > 0 THEN coalesce(h.headcount, 0) / m.managers END AS staff_per_manager
FROM typed_departments d LEFT JOIN m USING (dept_no) LEFT JOIN h USING (dept_no)
