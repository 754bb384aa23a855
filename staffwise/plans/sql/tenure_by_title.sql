SELECT t.title, avg(e.tenure_years) AS tenure
FROM enriched e JOIN typed_titles t ON t.title_id = e.emp_title_id
GROUP BY t.title
