SELECT country_name, n,
       CAST(round(CAST(ma AS DECIMAL(38,6)), 0) AS BIGINT) AS med_adj,
       CAST(round(CAST(mr AS DECIMAL(38,6)), 0) AS BIGINT) AS med_rent,
       CAST(rank() OVER (ORDER BY ma DESC) AS INTEGER) AS rank_real,
       CAST(rank() OVER (ORDER BY mr DESC) AS INTEGER) AS rank_rent
FROM (SELECT f.country_name, count(*) AS n,
             quantile_cont(CAST(f.comp_adjusted AS DOUBLE), 0.5) AS ma,
             quantile_cont(CAST(f.comp_usd AS DOUBLE) / (CAST(g.col_rent_index AS DOUBLE) / 100), 0.5) AS mr
      FROM fgv f JOIN geo g ON g.country_name = f.country_name
      WHERE g.col_rent_index IS NOT NULL AND g.col_rent_index <> 0
      GROUP BY f.country_name HAVING count(*) >= 30) s
