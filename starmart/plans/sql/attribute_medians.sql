SELECT dimension, label, count(*) AS n,
       CAST(round(CAST(quantile_cont(CAST(comp_usd AS DOUBLE), 0.5) AS DECIMAL(38,6)), 0) AS BIGINT) AS med_usd,
       CAST(round(CAST(quantile_cont(CAST(comp_adjusted AS DOUBLE), 0.5) AS DECIMAL(38,6)), 0) AS BIGINT) AS med_adj
FROM (
  SELECT 'devtype' AS dimension, devtype_name AS label, comp_usd, comp_adjusted FROM fgv
  UNION ALL SELECT 'education', education_level, comp_usd, comp_adjusted FROM fgv
  UNION ALL SELECT 'orgsize', org_size, comp_usd, comp_adjusted FROM fgv
  UNION ALL SELECT 'remotework', work_mode, comp_usd, comp_adjusted FROM fgv
  UNION ALL SELECT 'employment', employment_status, comp_usd, comp_adjusted FROM fgv
  UNION ALL SELECT 'industry', industry_name, comp_usd, comp_adjusted FROM fgv
  UNION ALL SELECT 'age', age_band, comp_usd, comp_adjusted FROM fgv
  UNION ALL SELECT 'experience', experience_band, comp_usd, comp_adjusted FROM fgv
) a GROUP BY dimension, label HAVING count(*) >= 30
