SELECT CAST(count(*) AS BIGINT) AS n_countries
FROM (SELECT country_name FROM fgv GROUP BY country_name HAVING count(*) >= 30) c
