SELECT c.country_name, c.n,
       CAST(round(CAST(c.ma AS DECIMAL(38,6)), 0) AS BIGINT) AS med_adj,
       c.n_remote / c.n AS remote_share,
       t.language_name AS top_language,
       t.users / c.n AS top_language_share
FROM (SELECT country_name, count(*) AS n, quantile_cont(CAST(comp_adjusted AS DOUBLE), 0.5) AS ma,
             count(*) FILTER (WHERE work_mode = 'Remote') AS n_remote
      FROM fgv GROUP BY country_name HAVING count(*) >= 30) c
LEFT JOIN (SELECT country_name, arg_min(language_name, (-users, language_name)) AS language_name, max(users) AS users
           FROM (SELECT country_name, language_name, count(*) AS users FROM fact_languages
                 WHERE comp_adjusted IS NOT NULL GROUP BY country_name, language_name) u
           GROUP BY country_name) t ON t.country_name = c.country_name
