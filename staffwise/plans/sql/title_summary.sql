SELECT t.title,
       count(*) AS headcount,
       count(*) FILTER (WHERE e.left2 = 1) AS leavers,
       count(*) FILTER (WHERE e.left2 = 1) / count(*) AS attrition_rate,
       avg(e.tenure_years) AS avg_tenure_years,
       (SELECT avg(s.salary) FROM typed_salaries s
         JOIN typed_employees x ON x.emp_no = s.emp_no
         JOIN typed_titles xt ON xt.title_id = x.emp_title_id
         WHERE xt.title = t.title) AS avg_salary
FROM enriched e JOIN typed_titles t ON t.title_id = e.emp_title_id
GROUP BY t.title
