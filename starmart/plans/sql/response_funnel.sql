SELECT CAST(step AS INTEGER) AS step, stage, CAST(n AS BIGINT) AS n_responses FROM (
  SELECT 1 AS step, 'delivered' AS stage, (SELECT count(*) FROM survey_responses) AS n
  UNION ALL SELECT 2, 'distinct', (SELECT count(*) FROM survey_distinct)
  UNION ALL SELECT 3, 'with_compensation', (SELECT count(*) FROM survey_distinct WHERE ConvertedCompYearly IS NOT NULL)
  UNION ALL SELECT 4, 'not_denied', (SELECT count(*) FROM survey_canonical WHERE ConvertedCompYearly IS NOT NULL AND NOT denied)
  UNION ALL SELECT 5, 'in_master', (SELECT count(*) FROM entering)
  UNION ALL SELECT 6, 'after_trim', (SELECT count(*) FROM facts)
  UNION ALL SELECT 7, 'with_adjusted', (SELECT count(*) FROM fgv)
) f
