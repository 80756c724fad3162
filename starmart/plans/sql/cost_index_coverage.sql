SELECT country_name, CAST(count(*) AS BIGINT) AS n_facts, CAST(count(comp_adjusted) AS BIGINT) AS n_adjusted, any_value(col_index) AS col_index
FROM facts GROUP BY country_name
