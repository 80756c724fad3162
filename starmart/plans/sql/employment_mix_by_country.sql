SELECT country_name, employment_status, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY country_name) AS share
FROM facts GROUP BY country_name, employment_status
