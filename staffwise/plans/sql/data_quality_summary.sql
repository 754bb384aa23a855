WITH emp_orphan AS (
    SELECT count(*) AS n FROM employees
    WHERE emp_title_id IS NOT NULL AND emp_title_id NOT IN (SELECT title_id FROM titles WHERE title_id IS NOT NULL)
),
de_orphan AS (
    SELECT count(*) AS n FROM dept_emp
    WHERE (emp_no IS NOT NULL AND emp_no NOT IN (SELECT emp_no FROM employees WHERE emp_no IS NOT NULL))
       OR (dept_no IS NOT NULL AND dept_no NOT IN (SELECT dept_no FROM departments WHERE dept_no IS NOT NULL))
),
dm_orphan AS (
    SELECT count(*) AS n FROM dept_manager
    WHERE (emp_no IS NOT NULL AND emp_no NOT IN (SELECT emp_no FROM employees WHERE emp_no IS NOT NULL))
       OR (dept_no IS NOT NULL AND dept_no NOT IN (SELECT dept_no FROM departments WHERE dept_no IS NOT NULL))
),
sal_orphan AS (
    SELECT count(*) AS n FROM salaries
    WHERE emp_no IS NOT NULL AND emp_no NOT IN (SELECT emp_no FROM employees WHERE emp_no IS NOT NULL)
)
SELECT 'departments' AS table_name, 'null' AS rule,
       (SELECT count(*) FROM departments WHERE dept_no IS NULL OR dept_name IS NULL) AS bad_rows
UNION ALL SELECT 'departments', 'duplicate_key',
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM departments WHERE dept_no IS NOT NULL GROUP BY dept_no HAVING count(*) > 1))
UNION ALL SELECT 'departments', 'orphan', 0
UNION ALL SELECT 'departments', 'too_long',
       (SELECT count(*) FROM departments WHERE length(dept_no) > 10 OR length(dept_name) > 30)
UNION ALL SELECT 'titles', 'null', (SELECT count(*) FROM titles WHERE title_id IS NULL OR title IS NULL)
UNION ALL SELECT 'titles', 'duplicate_key',
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM titles WHERE title_id IS NOT NULL GROUP BY title_id HAVING count(*) > 1))
UNION ALL SELECT 'titles', 'orphan', 0
UNION ALL SELECT 'titles', 'too_long', (SELECT count(*) FROM titles WHERE length(title_id) > 10 OR length(title) > 30)
UNION ALL SELECT 'employees', 'null',
       (SELECT count(*) FROM employees WHERE emp_no IS NULL OR emp_title_id IS NULL OR birth_date IS NULL
            OR birth_date = '' OR first_name IS NULL OR sex IS NULL OR hire_date IS NULL OR hire_date = ''
            OR no_of_projects IS NULL OR last_performance_rating IS NULL OR left2 IS NULL)
UNION ALL SELECT 'employees', 'duplicate_key',
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM employees WHERE emp_no IS NOT NULL GROUP BY emp_no HAVING count(*) > 1))
UNION ALL SELECT 'employees', 'orphan', (SELECT n FROM emp_orphan)
UNION ALL SELECT 'employees', 'too_long',
       (SELECT count(*) FROM employees WHERE length(emp_title_id) > 10 OR length(birth_date) > 10
            OR length(first_name) > 30 OR length(last_name) > 30 OR length(sex) > 1 OR length(hire_date) > 10
            OR length(last_performance_rating) > 10 OR length(last_date) > 10)
UNION ALL SELECT 'dept_emp', 'null', (SELECT count(*) FROM dept_emp WHERE emp_no IS NULL OR dept_no IS NULL)
UNION ALL SELECT 'dept_emp', 'duplicate_key', 0
UNION ALL SELECT 'dept_emp', 'orphan', (SELECT n FROM de_orphan)
UNION ALL SELECT 'dept_emp', 'too_long', (SELECT count(*) FROM dept_emp WHERE length(dept_no) > 10)
UNION ALL SELECT 'dept_manager', 'null', (SELECT count(*) FROM dept_manager WHERE emp_no IS NULL OR dept_no IS NULL)
UNION ALL SELECT 'dept_manager', 'duplicate_key', 0
UNION ALL SELECT 'dept_manager', 'orphan', (SELECT n FROM dm_orphan)
UNION ALL SELECT 'dept_manager', 'too_long', (SELECT count(*) FROM dept_manager WHERE length(dept_no) > 10)
UNION ALL SELECT 'salaries', 'null', (SELECT count(*) FROM salaries WHERE emp_no IS NULL OR salary IS NULL)
UNION ALL SELECT 'salaries', 'duplicate_key', 0
UNION ALL SELECT 'salaries', 'orphan', (SELECT n FROM sal_orphan)
UNION ALL SELECT 'salaries', 'too_long', 0
