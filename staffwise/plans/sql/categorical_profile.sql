WITH v AS (
    SELECT 'emp_title_id' AS column_name, 'string' AS dtype, emp_title_id AS value FROM wide
    UNION ALL SELECT 'birth_date', 'date', CAST(birth_date AS VARCHAR) FROM wide
    UNION ALL SELECT 'first_name', 'string', first_name FROM wide
    UNION ALL SELECT 'last_name', 'string', last_name FROM wide
    UNION ALL SELECT 'sex', 'string', sex FROM wide
    UNION ALL SELECT 'hire_date', 'date', CAST(hire_date AS VARCHAR) FROM wide
    UNION ALL SELECT 'last_performance_rating', 'string', last_performance_rating FROM wide
    UNION ALL SELECT 'last_date', 'date', CAST(last_date AS VARCHAR) FROM wide
    UNION ALL SELECT 'title_id', 'string', title_id FROM wide
    UNION ALL SELECT 'title', 'string', title FROM wide
    UNION ALL SELECT 'dept_no', 'string', dept_no FROM wide
    UNION ALL SELECT 'dept_name', 'string', dept_name FROM wide
)
SELECT column_name, any_value(dtype) AS dtype, count(*) AS tot, count(value) AS n,
       count(*) - count(value) AS nmiss, (count(*) - count(value)) / count(*) AS miss_perc,
       count(DISTINCT value) AS cardinality
FROM v GROUP BY column_name
