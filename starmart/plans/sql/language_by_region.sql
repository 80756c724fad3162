SELECT language_name, region, count(*) AS n,
       CAST(round(CAST(quantile_cont(CAST(comp_adjusted AS DOUBLE), 0.5) AS DECIMAL(38,6)), 0) AS BIGINT) AS med_adj
FROM fact_languages WHERE comp_adjusted IS NOT NULL GROUP BY language_name, region HAVING count(*) >= 30
