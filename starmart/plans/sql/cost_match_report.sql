SELECT c.Country AS cost_country, c.canonical AS canonical_country,
       CASE WHEN c.denied THEN 'denied' WHEN g.country_name IS NOT NULL THEN 'matched' ELSE 'unmatched' END AS status,
       CASE WHEN NOT c.denied THEN g.alpha3 END AS alpha3
FROM cost_named c LEFT JOIN geo g ON g.country_name = c.canonical
