SELECT l.country_name, l.language_name, CAST(count(*) AS BIGINT) AS n_users, CAST(t.n_facts AS BIGINT) AS n_facts,
       count(*) / t.n_facts AS share
FROM fact_languages l JOIN (SELECT country_name, count(*) AS n_facts FROM facts GROUP BY country_name) t
  ON t.country_name = l.country_name
GROUP BY l.country_name, l.language_name, t.n_facts
