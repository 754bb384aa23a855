WITH people AS (
    SELECT e.emp_no, e.sex, CAST(year(e.birth_date) // 10 * 10 AS INTEGER) AS birth_decade, t.title, d.dept_name,
           e.no_of_projects, e.last_performance_rating, e.left2
    FROM typed_employees e
    LEFT JOIN typed_titles t ON t.title_id = e.emp_title_id
    LEFT JOIN dept_emp1 d1 ON d1.emp_no = e.emp_no
    LEFT JOIN typed_departments d ON d.dept_no = d1.dept_no
),
one AS (SELECT *, count(*) OVER (PARTITION BY sex, birth_decade, title, dept_name) AS n FROM people),
two AS (SELECT *, count(*) OVER (PARTITION BY sex, birth_decade, title) AS m FROM one WHERE n < 10),
three AS (SELECT *, count(*) OVER (PARTITION BY sex, birth_decade) AS l FROM two WHERE m < 10)
SELECT sex, birth_decade, title, dept_name, no_of_projects, last_performance_rating, left2 FROM one WHERE n >= 10
UNION ALL SELECT sex, birth_decade, title, NULL, no_of_projects, last_performance_rating, left2 FROM two WHERE m >= 10
UNION ALL SELECT sex, birth_decade, NULL, NULL, no_of_projects, last_performance_rating, left2 FROM three WHERE l >= 10
