SELECT canonical AS country_name, CAST(count(*) AS BIGINT) AS n_responses,
       CAST(count(ConvertedCompYearly) AS BIGINT) AS n_with_compensation
FROM survey_canonical
WHERE NOT denied AND Country IS NOT NULL AND canonical IN (SELECT country_name FROM geo)
GROUP BY canonical
