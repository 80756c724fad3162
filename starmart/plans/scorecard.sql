-- Countries with at least :thr analysable facts: exact medians and both ranks.
-- Pay is counted per country and value, so a large country is never sorted row by row.
WITH pay AS (
    SELECT country_name, alpha3, region, inline(array(
        struct('usd' AS measure, comp_usd AS amount), struct('adj' AS measure, comp_adjusted AS amount)))
    FROM fact_survey_response JOIN dim_geography USING (geography_key)
    WHERE comp_adjusted IS NOT NULL
), counted AS (
    SELECT country_name, alpha3, region, measure, amount, count(*) AS times
    FROM pay GROUP BY country_name, alpha3, region, measure, amount
), running AS (
    SELECT *, sum(times) OVER (PARTITION BY country_name, measure ORDER BY amount) AS upto,
           sum(times) OVER (PARTITION BY country_name, measure) AS n
    FROM counted
), medians AS (
    -- The one or two middle values: their 1-based places are (n + 1) div 2 and n div 2 + 1.
    SELECT country_name, alpha3, region, max(n) AS n,
           avg(amount) FILTER (WHERE measure = 'usd') AS usd, avg(amount) FILTER (WHERE measure = 'adj') AS adj
    FROM running
    WHERE upto >= (n + 1) DIV 2 AND upto - times < n DIV 2 + 1
    GROUP BY country_name, alpha3, region
)
SELECT country_name, alpha3, region, n,
       CAST(round(usd, 0) AS BIGINT) AS med_usd, CAST(round(adj, 0) AS BIGINT) AS med_adj,
       rank() OVER (ORDER BY usd DESC) AS rank_nominal, rank() OVER (ORDER BY adj DESC) AS rank_real
FROM medians WHERE n >= :thr
