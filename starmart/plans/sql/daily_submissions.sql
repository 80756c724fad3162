SELECT CAST(timezone('UTC', submitted_at) AS DATE) AS day, CAST(count(*) AS BIGINT) AS n_responses,
       CAST(count(ConvertedCompYearly) AS BIGINT) AS n_with_compensation,
       CAST(timezone('UTC', submitted_at) AS DATE) >= DATE '2026-06-15' AS after_close
FROM survey_distinct GROUP BY 1, 4
