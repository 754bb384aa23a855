WITH s AS (
    SELECT "left" AS label,
           CASE WHEN (CAST(emp_no % 4294967296 AS HUGEINT) * 2654435761) % 4294967296 < 3006477107
                THEN 'train' ELSE 'test' END AS split
    FROM wide WHERE tenure_years IS NOT NULL AND no_of_projects IS NOT NULL
)
SELECT split, count(*) AS rows, count(*) FILTER (WHERE label = 1) AS leavers,
       (count(*) - count(*) FILTER (WHERE label = 1)) / count(*) AS majority_accuracy
FROM s GROUP BY split
