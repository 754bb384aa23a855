WITH f AS (
    SELECT 'sex' AS column_name, sex AS value, count(*) AS frequency FROM wide GROUP BY sex
    UNION ALL SELECT 'dept_name', dept_name, count(*) FROM wide GROUP BY dept_name
)
SELECT column_name, value, frequency,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, value ASC) - 1 AS INTEGER) AS category_index
FROM f
