SELECT country_name, count(*) AS n,
       quantile_cont(CAST(comp_adjusted AS DOUBLE), 0.25) AS p25,
       quantile_cont(CAST(comp_adjusted AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(comp_adjusted AS DOUBLE), 0.75) AS p75,
       quantile_cont(CAST(comp_adjusted AS DOUBLE), 0.75) - quantile_cont(CAST(comp_adjusted AS DOUBLE), 0.25) AS iqr
FROM fgv GROUP BY country_name HAVING count(*) >= 30
