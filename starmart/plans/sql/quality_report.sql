SELECT metric, CAST(value AS DECIMAL(20,2)) AS value FROM (
  SELECT 'facts' AS metric, CAST((SELECT count(*) FROM facts) AS DECIMAL(20,2)) AS value
  UNION ALL SELECT 'facts_null_adjusted', CAST((SELECT count(*) FROM facts WHERE comp_adjusted IS NULL) AS DECIMAL(20,2))
  UNION ALL SELECT 'countries', CAST((SELECT count(DISTINCT country_name) FROM facts) AS DECIMAL(20,2))
  UNION ALL SELECT 'bridge_rows', CAST((SELECT count(*) FROM fact_languages) AS DECIMAL(20,2))
  UNION ALL SELECT 'languages_per_fact', round(CAST((SELECT count(*) FROM fact_languages) AS DECIMAL(20,4)) / (SELECT count(*) FROM facts), 2)
) q
