WITH v AS (
    SELECT 'emp_no' AS column_name, 'bigint' AS dtype, CAST(emp_no AS DOUBLE) AS value FROM wide
    UNION ALL SELECT 'no_of_projects', 'int', no_of_projects FROM wide
    UNION ALL SELECT 'left', 'int', "left" FROM wide
    UNION ALL SELECT 'age', 'int', age FROM wide
    UNION ALL SELECT 'tenure_years', 'int', tenure_years FROM wide
    UNION ALL SELECT 'salary', 'int', salary FROM wide
),
s AS (
    SELECT column_name, any_value(dtype) AS dtype, count(*) AS tot, count(value) AS n,
           count(DISTINCT value) AS cardinality, sum(value) AS sum, avg(value) AS mean,
           stddev_samp(value) AS std, var_samp(value) AS var, min(value) AS min, max(value) AS max,
           quantile_cont(value, [0.01, 0.05, 0.10, 0.25, 0.50, 0.75, 0.90, 0.95, 0.99]) AS q
    FROM v GROUP BY column_name
)
SELECT column_name, dtype, tot, n, tot - n AS nmiss, (tot - n) / tot AS miss_perc, cardinality,
       sum, mean, std, var,
       q[6] - q[4] AS iqr, q[4] - 1.5 * (q[6] - q[4]) AS lc_iqr, q[6] + 1.5 * (q[6] - q[4]) AS uc_iqr,
       min, max, q[1] AS p1, q[2] AS p5, q[3] AS p10, q[4] AS p25, q[5] AS p50, q[6] AS p75,
       q[7] AS p90, q[8] AS p95, q[9] AS p99
FROM s
