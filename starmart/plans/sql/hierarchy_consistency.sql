SELECT sub_region, CAST(count(*) AS BIGINT) AS n_countries, CAST(count(DISTINCT region) AS BIGINT) AS n_regions
FROM geo GROUP BY sub_region
