SELECT last_name, last_name_cnt,
       CAST(row_number() OVER (ORDER BY last_name_cnt DESC, last_name ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT last_name, count(*) AS last_name_cnt FROM typed_employees GROUP BY last_name)
QUALIFY rank <= 100
