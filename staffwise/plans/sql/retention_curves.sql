SELECT dept_name, tenure_days, at_risk, leavers,
       product(1 - leavers / at_risk) OVER (PARTITION BY dept_name ORDER BY tenure_days) AS retained
FROM (
    SELECT dept_name, tenure_days, count(*) FILTER (WHERE left2 = 1) AS leavers,
           CAST(sum(count(*)) OVER (PARTITION BY dept_name ORDER BY tenure_days DESC) AS BIGINT) AS at_risk
    FROM (
        SELECT d.dept_name, e.left2,
               CAST(CASE WHEN e.left2 = 1 THEN e.last_date ELSE a.as_of_date END - e.hire_date AS INTEGER) AS tenure_days
        FROM typed_employees e, as_of a, dept_emp1 d1, typed_departments d
        WHERE d1.emp_no = e.emp_no AND d.dept_no = d1.dept_no
    )
    WHERE tenure_days >= 0
    GROUP BY dept_name, tenure_days
)
WHERE leavers > 0
