SELECT e.emp_no,
       CAST(year(CASE WHEN e.left2 = 1 THEN e.last_date ELSE a.as_of_date END) - year(e.hire_date) AS INTEGER) AS tenure_years_flag,
       CAST(year(coalesce(e.last_date, a.as_of_date)) - year(e.hire_date) AS INTEGER) AS tenure_years_date,
       CAST(coalesce(e.last_date, a.as_of_date) - e.hire_date AS INTEGER) AS tenure_days
FROM typed_employees e, as_of a
