-- Typed workforce tables in DuckDB SQL, as common table expressions over the raw
-- tables (registered as views under their raw names). Each report's SQL is
-- appended after these definitions.
employees_counted AS (
    SELECT emp_no, emp_title_id, birth_date, first_name, last_name, sex, hire_date,
           no_of_projects, last_performance_rating, left2, last_date, count(*) AS copies
    FROM employees
    GROUP BY ALL
),
employees_parsed AS (
    SELECT *,
           count(*) OVER (PARTITION BY emp_no) AS versions,
           CASE WHEN regexp_full_match(birth_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN try_strptime(birth_date, '%m/%d/%Y')::DATE END AS birth_d,
           CASE WHEN regexp_full_match(hire_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN try_strptime(hire_date, '%m/%d/%Y')::DATE END AS hire_d,
           CASE WHEN regexp_full_match(last_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN try_strptime(last_date, '%m/%d/%Y')::DATE END AS last_d
    FROM employees_counted
),
typed_employees AS (
    SELECT emp_no, emp_title_id, birth_d AS birth_date, first_name, last_name, sex,
           hire_d AS hire_date, no_of_projects, last_performance_rating, left2, last_d AS last_date
    FROM employees_parsed
    WHERE versions = 1
      AND birth_d IS NOT NULL AND hire_d IS NOT NULL
      AND (last_date IS NULL OR last_date = '' OR last_d IS NOT NULL)
      AND emp_title_id IS NOT NULL AND first_name IS NOT NULL AND sex IS NOT NULL
      AND no_of_projects IS NOT NULL AND last_performance_rating IS NOT NULL AND left2 IS NOT NULL
),
typed_departments AS (
    SELECT dept_no, dept_name
    FROM (SELECT DISTINCT dept_no, dept_name FROM departments)
    QUALIFY count(*) OVER (PARTITION BY dept_no) = 1 AND dept_no IS NOT NULL AND dept_name IS NOT NULL
),
typed_titles AS (
    SELECT title_id, title
    FROM (SELECT DISTINCT title_id, title FROM titles)
    QUALIFY count(*) OVER (PARTITION BY title_id) = 1 AND title_id IS NOT NULL AND title IS NOT NULL
),
typed_dept_emp AS (
    SELECT emp_no, dept_no FROM dept_emp WHERE emp_no IS NOT NULL AND dept_no IS NOT NULL
),
typed_dept_manager AS (
    SELECT dept_no, emp_no FROM dept_manager WHERE dept_no IS NOT NULL AND emp_no IS NOT NULL
),
typed_salaries AS (
    SELECT emp_no, salary FROM salaries WHERE emp_no IS NOT NULL AND salary IS NOT NULL
),
dept_emp1 AS (
    SELECT emp_no, max(dept_no) AS dept_no FROM typed_dept_emp GROUP BY emp_no
),
as_of AS (
    SELECT greatest(max(hire_date), max(last_date)) AS as_of_date FROM typed_employees
),
enriched AS (
    SELECT e.*,
           CAST(year(a.as_of_date) - year(e.birth_date) AS INTEGER) AS age,
           CAST(year(CASE WHEN e.left2 = 1 THEN e.last_date ELSE a.as_of_date END)
                - year(e.hire_date) AS INTEGER) AS tenure_years
    FROM typed_employees e, as_of a
),
wide AS (
    SELECT e.emp_no, e.emp_title_id, e.birth_date, e.first_name, e.last_name, e.sex, e.hire_date,
           e.no_of_projects, e.last_performance_rating, e.left2 AS "left", e.last_date, e.age,
           e.tenure_years, t.title_id, t.title, s.salary, d1.dept_no, d.dept_name
    FROM enriched e
    JOIN typed_titles t ON e.emp_title_id = t.title_id
    JOIN typed_salaries s ON s.emp_no = e.emp_no
    JOIN dept_emp1 d1 ON d1.emp_no = e.emp_no
    JOIN typed_departments d ON d.dept_no = d1.dept_no
)
