SELECT CAST(timezone('UTC', submitted_at) AS DATE) AS day, CAST(count(*) AS BIGINT) AS n_responses
FROM survey_distinct GROUP BY 1
