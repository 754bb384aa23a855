WITH years AS (
    SELECT CAST(unnest(range((SELECT min(year(hire_date)) FROM typed_employees),
                             (SELECT year(as_of_date) FROM as_of) + 1)) AS INTEGER) AS year
),
h AS (SELECT CAST(year(hire_date) AS INTEGER) AS year, count(*) AS hires FROM typed_employees GROUP BY 1),
l AS (SELECT CAST(year(last_date) AS INTEGER) AS year, count(*) AS leavers FROM typed_employees
      WHERE left2 = 1 AND last_date IS NOT NULL GROUP BY 1)
SELECT y.year, coalesce(h.hires, 0) AS hires, coalesce(l.leavers, 0) AS leavers,
       coalesce(h.hires, 0) - coalesce(l.leavers, 0) AS net
FROM years y LEFT JOIN h USING (year) LEFT JOIN l USING (year)
