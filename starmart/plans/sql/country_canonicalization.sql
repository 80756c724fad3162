SELECT s.Country AS raw_country, any_value(s.canonical) AS canonical_country,
       CASE WHEN s.Country IS NULL THEN 'missing'
            WHEN any_value(s.denied) THEN 'denied'
            WHEN any_value(s.canonical) IN (SELECT country_name FROM geo) THEN 'matched'
            ELSE 'unmatched' END AS status,
       CAST(count(*) AS BIGINT) AS n_responses
FROM survey_canonical s GROUP BY s.Country
