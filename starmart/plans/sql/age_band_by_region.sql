SELECT age_band, region, count(*) AS n,
       CAST(round(CAST(quantile_cont(CAST(comp_adjusted AS DOUBLE), 0.5) AS DECIMAL(38,6)), 0) AS BIGINT) AS med_adj
FROM fgv GROUP BY age_band, region HAVING count(*) >= 30
