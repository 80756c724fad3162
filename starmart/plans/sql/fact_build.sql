SELECT response_id, country_name, years_code_pro, experience_band, devtype_name, education_level, org_size,
       work_mode, employment_status, industry_name, age_band, comp_usd, comp_adjusted
FROM facts
