SELECT fact_key, response_id, geography_key, experience_key, devtype_key, education_key, orgsize_key, remotework_key,
       employment_key, industry_key, age_key, comp_usd, comp_adjusted, country_name, sub_region, region, col_index
FROM (
SELECT CAST(row_number() OVER (ORDER BY response_id) AS BIGINT) AS fact_key, response_id,
       CAST((SELECT count(*) FROM geo g WHERE g.alpha3 <= f.alpha3) AS INTEGER) AS geography_key,
       CAST(CASE WHEN years IS NULL THEN 0 ELSE dense_rank() OVER (PARTITION BY years IS NULL ORDER BY years) END AS INTEGER) AS experience_key,
       CAST(CASE WHEN devtype_name = 'Unknown' THEN 0 ELSE dense_rank() OVER (PARTITION BY devtype_name = 'Unknown' ORDER BY devtype_name) END AS INTEGER) AS devtype_key,
       CAST(CASE WHEN education_level = 'Unknown' THEN 0 ELSE dense_rank() OVER (PARTITION BY education_level = 'Unknown' ORDER BY education_level) END AS INTEGER) AS education_key,
       CAST(CASE WHEN org_size = 'Unknown' THEN 0 ELSE dense_rank() OVER (PARTITION BY org_size = 'Unknown' ORDER BY org_size) END AS INTEGER) AS orgsize_key,
       CAST(CASE WHEN work_mode = 'Unknown' THEN 0 ELSE dense_rank() OVER (PARTITION BY work_mode = 'Unknown' ORDER BY work_mode) END AS INTEGER) AS remotework_key,
       CAST(CASE WHEN employment_status = 'Unknown' THEN 0 ELSE dense_rank() OVER (PARTITION BY employment_status = 'Unknown' ORDER BY employment_status) END AS INTEGER) AS employment_key,
       CAST(CASE WHEN industry_name = 'Unknown' THEN 0 ELSE dense_rank() OVER (PARTITION BY industry_name = 'Unknown' ORDER BY industry_name) END AS INTEGER) AS industry_key,
       CAST(CASE WHEN age_band = 'Unknown' THEN 0 ELSE dense_rank() OVER (PARTITION BY age_band = 'Unknown' ORDER BY age_band) END AS INTEGER) AS age_key,
       comp_usd, comp_adjusted, country_name, sub_region, region, col_index
FROM facts f
) keyed WHERE comp_adjusted IS NOT NULL
