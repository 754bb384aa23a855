SELECT tenure_years, count(*) AS tenure_cnt FROM enriched GROUP BY tenure_years
