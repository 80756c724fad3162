SELECT language_name, n_users, n_non_users,
       CAST(round(CAST(mu AS DECIMAL(38,6)), 0) AS BIGINT) AS med_users,
       CAST(round(CAST(mn AS DECIMAL(38,6)), 0) AS BIGINT) AS med_non_users,
       mu / mn - 1 AS premium
FROM (
  SELECT l.language_name,
    (SELECT count(*) FROM fact_languages u WHERE u.language_name = l.language_name AND u.comp_adjusted IS NOT NULL) AS n_users,
    (SELECT count(*) FROM fgv f WHERE f.response_id NOT IN
        (SELECT response_id FROM fact_languages u WHERE u.language_name = l.language_name)) AS n_non_users,
    (SELECT quantile_cont(CAST(comp_adjusted AS DOUBLE), 0.5) FROM fact_languages u
      WHERE u.language_name = l.language_name AND u.comp_adjusted IS NOT NULL) AS mu,
    (SELECT quantile_cont(CAST(comp_adjusted AS DOUBLE), 0.5) FROM fgv f WHERE f.response_id NOT IN
        (SELECT response_id FROM fact_languages u WHERE u.language_name = l.language_name)) AS mn
  FROM (SELECT DISTINCT language_name FROM fact_languages) l
) p
WHERE n_users >= 200 AND n_non_users >= 200
