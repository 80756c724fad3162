SELECT * FROM (
SELECT c.country_name, g.alpha3, g.region, c.n,
       CAST(round(CAST(c.mu AS DECIMAL(38,6)), 0) AS BIGINT) AS med_usd,
       CAST(round(CAST(c.ma AS DECIMAL(38,6)), 0) AS BIGINT) AS med_adj,
       CAST(rank() OVER (ORDER BY c.mu DESC) AS INTEGER) AS rank_nominal,
       CAST(rank() OVER (ORDER BY c.ma DESC) AS INTEGER) AS rank_real,
       CAST(rank() OVER (ORDER BY c.mu DESC) - rank() OVER (ORDER BY c.ma DESC) AS INTEGER) AS places_gained
FROM (SELECT country_name, count(*) AS n, quantile_cont(CAST(comp_usd AS DOUBLE), 0.5) AS mu,
             quantile_cont(CAST(comp_adjusted AS DOUBLE), 0.5) AS ma
      FROM fgv GROUP BY country_name HAVING count(*) >= 30) c
JOIN geo g ON g.country_name = c.country_name) s
WHERE country_name = 'Varenland'
