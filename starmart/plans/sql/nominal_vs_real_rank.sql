SELECT country_name, n,
       CAST(round(CAST(mu AS DECIMAL(38,6)), 0) AS BIGINT) AS med_usd,
       CAST(round(CAST(ma AS DECIMAL(38,6)), 0) AS BIGINT) AS med_adj,
       CAST(rank() OVER (ORDER BY mu DESC) AS INTEGER) AS rank_nominal,
       CAST(rank() OVER (ORDER BY ma DESC) AS INTEGER) AS rank_real,
       CAST(rank() OVER (ORDER BY mu DESC) - rank() OVER (ORDER BY ma DESC) AS INTEGER) AS places_gained
FROM (SELECT country_name, count(*) AS n, quantile_cont(CAST(comp_usd AS DOUBLE), 0.5) AS mu,
             quantile_cont(CAST(comp_adjusted AS DOUBLE), 0.5) AS ma
      FROM fgv GROUP BY country_name HAVING count(*) >= 30) c
ORDER BY places_gained DESC, med_adj DESC, country_name LIMIT 20
