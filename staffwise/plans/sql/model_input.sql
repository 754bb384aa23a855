SELECT sex, no_of_projects, last_performance_rating, "left" AS label, age, tenure_years, title, salary, dept_name
FROM wide
