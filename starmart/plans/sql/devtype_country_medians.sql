SELECT country_name, devtype_name, n, CAST(round(CAST(ma AS DECIMAL(38,6)), 0) AS BIGINT) AS med_adj,
       CAST(rank() OVER (PARTITION BY country_name ORDER BY ma DESC) AS INTEGER) AS rank_in_country
FROM (SELECT country_name, devtype_name, count(*) AS n, quantile_cont(CAST(comp_adjusted AS DOUBLE), 0.5) AS ma
      FROM fgv GROUP BY country_name, devtype_name HAVING count(*) >= 30) s
