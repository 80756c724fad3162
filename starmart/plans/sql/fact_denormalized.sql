SELECT f.response_id, f.country_name, f.years_code_pro, f.experience_band, f.devtype_name, f.education_level, f.org_size,
       f.work_mode, f.employment_status, f.industry_name, f.age_band, f.comp_usd, f.comp_adjusted,
       f.alpha3, f.sub_region, f.region, f.col_index,
       coalesce((SELECT list_sort(list(l.language_name)) FROM fact_languages l WHERE l.response_id = f.response_id), []) AS languages
FROM facts f
