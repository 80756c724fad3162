SELECT dimension, CAST(CASE WHEN label = 'Unknown' THEN 0
                            ELSE row_number() OVER (PARTITION BY dimension, label = 'Unknown' ORDER BY label) END AS INTEGER) AS member_key,
       label
FROM (
  SELECT DISTINCT dimension, label FROM (
    SELECT 'devtype' AS dimension, devtype_name AS label FROM facts
    UNION ALL SELECT 'education', education_level FROM facts
    UNION ALL SELECT 'orgsize', org_size FROM facts
    UNION ALL SELECT 'remotework', work_mode FROM facts
    UNION ALL SELECT 'employment', employment_status FROM facts
    UNION ALL SELECT 'industry', industry_name FROM facts
    UNION ALL SELECT 'age', age_band FROM facts
    UNION ALL SELECT d, 'Unknown' FROM (VALUES ('devtype'), ('education'), ('orgsize'), ('remotework'), ('employment'), ('industry'), ('age')) v(d)
  ) u
) m
