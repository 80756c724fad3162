SELECT CAST(t.min_n AS INTEGER) AS min_n,
       CAST(count(c.country_name) AS BIGINT) AS n_countries,
       arg_min(c.country_name, (-c.ma, c.country_name)) AS top_country,
       CAST(round(CAST(max(c.ma) AS DECIMAL(38,6)), 0) AS BIGINT) AS top_med_adj
FROM range(10, 201, 5) t(min_n)
LEFT JOIN (SELECT country_name, count(*) AS n, quantile_cont(CAST(comp_adjusted AS DOUBLE), 0.5) AS ma
           FROM fgv GROUP BY country_name) c ON c.n >= t.min_n
GROUP BY t.min_n
