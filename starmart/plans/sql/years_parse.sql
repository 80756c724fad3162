SELECT YearsCodePro AS raw_years,
       CAST(CASE WHEN YearsCodePro IS NULL THEN NULL WHEN YearsCodePro = 'Less than 1 year' THEN 0
                 WHEN YearsCodePro = 'More than 50 years' THEN 51
                 ELSE trunc(CAST(YearsCodePro AS DOUBLE)) END AS SMALLINT) AS years_code_pro,
       CASE WHEN YearsCodePro IS NULL THEN 'Unknown'
            WHEN YearsCodePro = 'Less than 1 year' THEN 'Junior (0-2)'
            WHEN YearsCodePro = 'More than 50 years' THEN 'Expert (11+)'
            WHEN trunc(CAST(YearsCodePro AS DOUBLE)) <= 2 THEN 'Junior (0-2)'
            WHEN trunc(CAST(YearsCodePro AS DOUBLE)) <= 5 THEN 'Mid (3-5)'
            WHEN trunc(CAST(YearsCodePro AS DOUBLE)) <= 10 THEN 'Senior (6-10)'
            ELSE 'Expert (11+)' END AS experience_band,
       CAST(count(*) AS BIGINT) AS n_responses
FROM survey_distinct GROUP BY YearsCodePro
