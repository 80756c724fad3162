, banded AS (
  SELECT country_name, experience_band, comp_adjusted FROM fgv WHERE experience_band <> 'Unknown'
),
shares AS (
  SELECT experience_band, count(*) / (SELECT count(*) FROM banded) AS share FROM banded GROUP BY ALL
),
kept AS (
  SELECT country_name, count(*) AS n, quantile_cont(CAST(comp_adjusted AS DOUBLE), 0.5) AS med_adj
  FROM banded GROUP BY ALL HAVING count(*) >= 30 AND count(DISTINCT experience_band) = 4
),
weighted AS (
  SELECT country_name, comp_adjusted, share / count(*) OVER (PARTITION BY country_name, experience_band) AS weight
  FROM banded JOIN shares USING (experience_band)
),
running AS (
  SELECT country_name, comp_adjusted, sum(weight) OVER (PARTITION BY country_name ORDER BY comp_adjusted) AS upto FROM weighted
),
same_mix AS (
  SELECT country_name, CAST(min(comp_adjusted) AS DOUBLE) AS same_mix_adj FROM running WHERE upto >= 0.5 - 1e-9 GROUP BY ALL
)
SELECT country_name, n, med_adj, same_mix_adj,
       CAST(rank() OVER (ORDER BY round(med_adj, 6) DESC) AS INTEGER) AS rank_real,
       CAST(rank() OVER (ORDER BY same_mix_adj DESC) AS INTEGER) AS rank_same_mix
FROM kept JOIN same_mix USING (country_name)
