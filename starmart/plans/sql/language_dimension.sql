SELECT CAST(row_number() OVER (ORDER BY language_name) AS INTEGER) AS language_key, language_name
FROM (SELECT DISTINCT language_name FROM fact_languages) l
