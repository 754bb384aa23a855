SELECT m.dept_no, d.dept_name, m.emp_no, e.last_name, e.first_name, t.title
FROM typed_dept_manager m
JOIN typed_departments d ON d.dept_no = m.dept_no
JOIN typed_employees e ON e.emp_no = m.emp_no
JOIN typed_titles t ON t.title_id = e.emp_title_id
