SELECT CAST(year(coalesce(e.last_date, a.as_of_date)) - year(e.hire_date) AS INTEGER) AS tenure_years,
       count(*) AS tenure_cnt
FROM typed_employees e, as_of a
GROUP BY 1
