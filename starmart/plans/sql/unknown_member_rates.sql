SELECT dimension, CAST(n_facts AS BIGINT) AS n_facts, CAST(n_unknown AS BIGINT) AS n_unknown, n_unknown / n_facts AS share_unknown FROM (
  SELECT 'devtype' AS dimension, count(*) AS n_facts, count(*) FILTER (WHERE devtype_name = 'Unknown') AS n_unknown FROM facts
  UNION ALL SELECT 'education', count(*), count(*) FILTER (WHERE education_level = 'Unknown') FROM facts
  UNION ALL SELECT 'orgsize', count(*), count(*) FILTER (WHERE org_size = 'Unknown') FROM facts
  UNION ALL SELECT 'remotework', count(*), count(*) FILTER (WHERE work_mode = 'Unknown') FROM facts
  UNION ALL SELECT 'employment', count(*), count(*) FILTER (WHERE employment_status = 'Unknown') FROM facts
  UNION ALL SELECT 'industry', count(*), count(*) FILTER (WHERE industry_name = 'Unknown') FROM facts
  UNION ALL SELECT 'age', count(*), count(*) FILTER (WHERE age_band = 'Unknown') FROM facts
  UNION ALL SELECT 'experience', count(*), count(*) FILTER (WHERE experience_band = 'Unknown') FROM facts
) u
