SELECT CAST(row_number() OVER (ORDER BY alpha3) AS INTEGER) AS geography_key, country_name, alpha3, sub_region, region,
       col_index, rent_index, col_rent_index, groceries_index, restaurant_index, lpp_index
FROM geo
