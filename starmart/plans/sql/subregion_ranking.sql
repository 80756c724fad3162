SELECT region, sub_region, n, CAST(round(CAST(ma AS DECIMAL(38,6)), 0) AS BIGINT) AS med_adj,
       CAST(rank() OVER (ORDER BY ma DESC) AS INTEGER) AS rank_real
FROM (SELECT region, sub_region, count(*) AS n, quantile_cont(CAST(comp_adjusted AS DOUBLE), 0.5) AS ma
      FROM fgv GROUP BY region, sub_region HAVING count(*) >= 30) s
