SELECT dept_no, dept_name, month, hires, leavers, headcount,
       CASE WHEN row_number() OVER w >= 12 AND avg(headcount) OVER y <> 0
            THEN sum(leavers) OVER y / avg(headcount) OVER y END AS turnover_12m
FROM (
    SELECT d.dept_no, d.dept_name, m.month,
           count(*) FILTER (WHERE date_trunc('month', e.hire_date) = m.month) AS hires,
           count(*) FILTER (WHERE e.left2 = 1 AND date_trunc('month', e.last_date) = m.month) AS leavers,
           count(*) FILTER (WHERE e.hire_date <= last_day(m.month)
                              AND NOT (e.left2 = 1 AND e.last_date <= last_day(m.month))) AS headcount
    FROM typed_departments d
    CROSS JOIN (
        SELECT CAST(unnest(generate_series(
                   date_trunc('month', (SELECT min(hire_date) FROM typed_employees)),
                   date_trunc('month', (SELECT as_of_date FROM as_of)), INTERVAL 1 MONTH)) AS DATE) AS month
    ) m
    LEFT JOIN (
        SELECT * FROM typed_employees JOIN dept_emp1 USING (emp_no) WHERE left2 <> 1 OR last_date IS NOT NULL
    ) e ON e.dept_no = d.dept_no
    GROUP BY d.dept_no, d.dept_name, m.month
)
WINDOW w AS (PARTITION BY dept_no ORDER BY month),
       y AS (PARTITION BY dept_no ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
