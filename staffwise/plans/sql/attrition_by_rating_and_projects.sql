SELECT last_performance_rating, no_of_projects, count(*) AS employees,
       count(*) FILTER (WHERE left2 = 1) AS leavers,
       count(*) FILTER (WHERE left2 = 1) / count(*) AS attrition_rate
FROM typed_employees
GROUP BY last_performance_rating, no_of_projects
