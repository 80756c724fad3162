SELECT region,
  CASE WHEN count(*) FILTER (WHERE experience_band = 'Junior (0-2)') >= 30 THEN CAST(round(CAST(quantile_cont(CAST(comp_adjusted AS DOUBLE), 0.5) FILTER (WHERE experience_band = 'Junior (0-2)') AS DECIMAL(38,6)), 0) AS BIGINT) END AS med_junior,
  CASE WHEN count(*) FILTER (WHERE experience_band = 'Mid (3-5)') >= 30 THEN CAST(round(CAST(quantile_cont(CAST(comp_adjusted AS DOUBLE), 0.5) FILTER (WHERE experience_band = 'Mid (3-5)') AS DECIMAL(38,6)), 0) AS BIGINT) END AS med_mid,
  CASE WHEN count(*) FILTER (WHERE experience_band = 'Senior (6-10)') >= 30 THEN CAST(round(CAST(quantile_cont(CAST(comp_adjusted AS DOUBLE), 0.5) FILTER (WHERE experience_band = 'Senior (6-10)') AS DECIMAL(38,6)), 0) AS BIGINT) END AS med_senior,
  CASE WHEN count(*) FILTER (WHERE experience_band = 'Expert (11+)') >= 30 THEN CAST(round(CAST(quantile_cont(CAST(comp_adjusted AS DOUBLE), 0.5) FILTER (WHERE experience_band = 'Expert (11+)') AS DECIMAL(38,6)), 0) AS BIGINT) END AS med_expert
FROM fgv GROUP BY region
