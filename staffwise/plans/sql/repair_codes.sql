SELECT v.table_name, v.column_name, v.value,
       CASE WHEN count(k.code) = 1 THEN max(k.code) END AS repaired, any_value(v.n) AS "rows"
FROM (
    SELECT 'employees' AS table_name, 'emp_title_id' AS column_name, emp_title_id AS value, count(*) AS n
    FROM typed_employees GROUP BY ALL
    UNION ALL SELECT 'employees', 'sex', sex, count(*) FROM typed_employees GROUP BY ALL
    UNION ALL SELECT 'employees', 'last_performance_rating', last_performance_rating, count(*)
    FROM typed_employees GROUP BY ALL
    UNION ALL SELECT 'dept_emp', 'dept_no', dept_no, count(*) FROM typed_dept_emp GROUP BY ALL
) v
LEFT JOIN (
    SELECT 'emp_title_id' AS column_name, title_id AS code FROM typed_titles
    UNION ALL SELECT 'dept_no', dept_no FROM typed_departments
    UNION ALL SELECT 'sex', unnest(['M', 'F'])
    UNION ALL SELECT 'last_performance_rating', unnest(['S', 'A', 'B', 'C', 'PIP'])
) k ON k.column_name = v.column_name AND lower(trim(k.code, ' ')) = lower(trim(v.value, ' '))
GROUP BY v.table_name, v.column_name, v.value
HAVING count(*) FILTER (WHERE k.code = v.value) = 0
