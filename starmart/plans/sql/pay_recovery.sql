, rates AS (
  SELECT Currency, quantile_cont(CompTotal / ConvertedCompYearly, 0.5) AS rate
  FROM survey_distinct WHERE CompTotal > 0 AND ConvertedCompYearly > 0 AND Currency IS NOT NULL
  GROUP BY Currency HAVING count(*) >= 30
),
recovered AS (
  SELECT s.ResponseId AS response_id, g.country_name, s.Currency AS currency, r.rate, s.CompTotal / r.rate AS comp_usd, g.col_double
  FROM survey_canonical s JOIN geo g ON g.country_name = s.canonical JOIN rates r ON r.Currency = s.Currency
  WHERE s.ConvertedCompYearly IS NULL AND s.CompTotal > 0 AND NOT s.denied
)
SELECT response_id, country_name, currency, rate, comp_usd, comp_usd / (nullif(col_double, 0) / 100) AS comp_adjusted
FROM recovered, bounds WHERE comp_usd BETWEEN lo_bound AND hi_bound
