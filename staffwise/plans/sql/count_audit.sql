SELECT 'raw' AS stage, 'departments' AS table_name, (SELECT count(*) FROM departments) AS records
UNION ALL SELECT 'raw', 'titles', (SELECT count(*) FROM titles)
UNION ALL SELECT 'raw', 'employees', (SELECT count(*) FROM employees)
UNION ALL SELECT 'raw', 'dept_emp', (SELECT count(*) FROM dept_emp)
UNION ALL SELECT 'raw', 'dept_manager', (SELECT count(*) FROM dept_manager)
UNION ALL SELECT 'raw', 'salaries', (SELECT count(*) FROM salaries)
UNION ALL SELECT 'typed', 'departments', (SELECT count(*) FROM typed_departments)
UNION ALL SELECT 'typed', 'titles', (SELECT count(*) FROM typed_titles)
UNION ALL SELECT 'typed', 'employees', (SELECT count(*) FROM typed_employees)
UNION ALL SELECT 'typed', 'dept_emp', (SELECT count(*) FROM typed_dept_emp)
UNION ALL SELECT 'typed', 'dept_manager', (SELECT count(*) FROM typed_dept_manager)
UNION ALL SELECT 'typed', 'salaries', (SELECT count(*) FROM typed_salaries)
UNION ALL SELECT 'typed', 'dept_emp1', (SELECT count(*) FROM dept_emp1)
