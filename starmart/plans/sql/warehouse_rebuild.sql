SELECT table_name, CAST(n_rows AS BIGINT) AS n_rows FROM (
  SELECT 'dim_geography' AS table_name, (SELECT count(*) FROM geo) AS n_rows
  UNION ALL SELECT 'dim_experience', (SELECT count(DISTINCT years) + 1 FROM facts)
  UNION ALL SELECT 'dim_devtype', (SELECT count(DISTINCT devtype_name) + CASE WHEN count(*) FILTER (WHERE devtype_name = 'Unknown') = 0 THEN 1 ELSE 0 END FROM facts)
  UNION ALL SELECT 'dim_education', (SELECT count(DISTINCT education_level) + CASE WHEN count(*) FILTER (WHERE education_level = 'Unknown') = 0 THEN 1 ELSE 0 END FROM facts)
  UNION ALL SELECT 'dim_orgsize', (SELECT count(DISTINCT org_size) + CASE WHEN count(*) FILTER (WHERE org_size = 'Unknown') = 0 THEN 1 ELSE 0 END FROM facts)
  UNION ALL SELECT 'dim_remotework', (SELECT count(DISTINCT work_mode) + CASE WHEN count(*) FILTER (WHERE work_mode = 'Unknown') = 0 THEN 1 ELSE 0 END FROM facts)
  UNION ALL SELECT 'dim_employment', (SELECT count(DISTINCT employment_status) + CASE WHEN count(*) FILTER (WHERE employment_status = 'Unknown') = 0 THEN 1 ELSE 0 END FROM facts)
  UNION ALL SELECT 'dim_industry', (SELECT count(DISTINCT industry_name) + CASE WHEN count(*) FILTER (WHERE industry_name = 'Unknown') = 0 THEN 1 ELSE 0 END FROM facts)
  UNION ALL SELECT 'dim_age', (SELECT count(DISTINCT age_band) + CASE WHEN count(*) FILTER (WHERE age_band = 'Unknown') = 0 THEN 1 ELSE 0 END FROM facts)
  UNION ALL SELECT 'dim_language', (SELECT count(DISTINCT language_name) FROM fact_languages)
  UNION ALL SELECT 'fact_survey_response', (SELECT count(*) FROM facts)
  UNION ALL SELECT 'bridge_response_language', (SELECT count(*) FROM fact_languages)
) t
