SELECT CASE WHEN grouping(sub_region) = 1 THEN '** TOTALE EUROPA **' ELSE sub_region END AS sub_region,
       count(*) AS n,
       CAST(round(CAST(quantile_cont(CAST(comp_adjusted AS DOUBLE), 0.5) AS DECIMAL(38,6)), 0) AS BIGINT) AS med_adj
FROM (SELECT * FROM fgv WHERE region = 'Europe') e GROUP BY ROLLUP (sub_region)
