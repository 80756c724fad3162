SELECT 0 AS experience_key, CAST(NULL AS SMALLINT) AS years_code_pro, 'Unknown' AS experience_band
UNION ALL
SELECT CAST(row_number() OVER (ORDER BY years) AS INTEGER), CAST(years AS SMALLINT),
       CASE WHEN years <= 2 THEN 'Junior (0-2)' WHEN years <= 5 THEN 'Mid (3-5)' WHEN years <= 10 THEN 'Senior (6-10)' ELSE 'Expert (11+)' END
FROM (SELECT DISTINCT years FROM facts WHERE years IS NOT NULL) y
