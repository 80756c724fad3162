SELECT country_name, count(*) AS n,
       CAST(round(CAST(quantile_cont(CAST(comp_adjusted AS DOUBLE), 0.5) AS DECIMAL(38,6)), 0) AS BIGINT) AS med_adj
FROM fgv WHERE devtype_name = 'Developer, full-stack' GROUP BY country_name HAVING count(*) >= 30
ORDER BY med_adj DESC, country_name LIMIT 10
