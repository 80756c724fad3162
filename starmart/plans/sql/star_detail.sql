SELECT response_id, country_name, sub_region, experience_band, devtype_name, work_mode, comp_usd, col_index, comp_adjusted
FROM facts WHERE country_name = 'Varenland'
ORDER BY comp_adjusted DESC NULLS FIRST, response_id LIMIT 5
