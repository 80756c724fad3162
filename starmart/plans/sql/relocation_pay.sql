, countries AS (
    SELECT country_name, count(*) AS n, any_value(CAST(col_index AS DOUBLE)) AS cost,
           quantile_cont(CAST(comp_usd AS DOUBLE), 0.5) AS median
    FROM fgv GROUP BY country_name HAVING count(*) >= 30
), moves AS (
    SELECT o.country_name AS origin, d.country_name AS destination,
           CAST(round(CAST(o.median * d.cost / o.cost AS DECIMAL(38,6)), 0) AS BIGINT) AS needed_usd
    FROM countries o JOIN countries d ON o.country_name <> d.country_name
)
SELECT origin, destination, needed_usd, count(*) FILTER (comp_usd >= needed_usd) / count(*) AS share_reaching
FROM moves JOIN fgv ON fgv.country_name = destination GROUP BY ALL
