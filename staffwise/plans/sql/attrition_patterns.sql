WITH cuts AS (
    SELECT i AS band, min(salary) FILTER (WHERE below * 10 >= total * i) AS upper
    FROM (SELECT salary, count(*) OVER (ORDER BY salary) AS below, count(*) OVER () AS total FROM typed_salaries), range(1, 11) r(i)
    GROUP BY i
),
people AS (
    SELECT e.last_performance_rating, t.title, d.dept_name, e.left2,
           (SELECT count(*) + 1 FROM cuts WHERE upper < s.salary) AS salary_band
    FROM typed_employees e
    JOIN typed_titles t ON t.title_id = e.emp_title_id
    JOIN dept_emp1 d1 ON d1.emp_no = e.emp_no
    JOIN typed_departments d ON d.dept_no = d1.dept_no
    JOIN (SELECT emp_no, max(salary) AS salary FROM typed_salaries GROUP BY emp_no) s ON s.emp_no = e.emp_no
),
totals AS (SELECT count(*) AS n, count(*) FILTER (WHERE left2 = 1) AS gone FROM people),
patterns AS (
    SELECT last_performance_rating, title, dept_name, salary_band, count(*) AS employees,
           count(*) FILTER (WHERE left2 = 1) AS leavers,
           grouping(last_performance_rating, title, dept_name, salary_band) AS open
    FROM people
    GROUP BY CUBE (last_performance_rating, title, dept_name, salary_band)
)
SELECT last_performance_rating, title, dept_name, salary_band, employees, leavers,
       leavers / n AS support, leavers / employees AS confidence, (leavers / employees) / (gone / n) AS lift
FROM patterns, totals
WHERE open < 15 AND leavers >= n / 1000
