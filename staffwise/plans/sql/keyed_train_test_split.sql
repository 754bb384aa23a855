SELECT emp_no,
       CASE WHEN (CAST(emp_no % 4294967296 AS HUGEINT) * 2654435761) % 4294967296 < 3006477107
            THEN 'train' ELSE 'test' END AS split
FROM (SELECT DISTINCT emp_no FROM wide)
