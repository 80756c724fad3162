SELECT response_id, country_name, sub_region, region, col_index, comp_usd, comp_adjusted FROM fgv
