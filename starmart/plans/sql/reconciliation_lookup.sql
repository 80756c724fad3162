SELECT country_name, alpha3, sub_region, region, col_index
FROM geo WHERE alpha3 IN ('XCR', 'XNC', 'XVL', 'XOS', 'XCA')
