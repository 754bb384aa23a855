SELECT concat_ws(',', CASE WHEN grouping(d.dept_name) = 0 THEN 'dept_name' END,
                 CASE WHEN grouping(t.title) = 0 THEN 'title' END,
                 CASE WHEN grouping(e.sex) = 0 THEN 'sex' END) AS grouped_by,
       d.dept_name, t.title, e.sex, count(*) AS employees,
       count(*) FILTER (WHERE e.left2 = 1) AS leavers,
       count(*) FILTER (WHERE e.left2 = 1) / count(*) AS attrition_rate
FROM typed_employees e
LEFT JOIN typed_titles t ON t.title_id = e.emp_title_id
LEFT JOIN dept_emp1 d1 ON d1.emp_no = e.emp_no
LEFT JOIN typed_departments d ON d.dept_no = d1.dept_no
GROUP BY CUBE (d.dept_name, t.title, e.sex)
