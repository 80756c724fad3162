SELECT alpha_3 AS alpha3, name AS raw_name, country_name,
       CASE WHEN region IS NULL OR sub_region IS NULL THEN 'dropped'
            WHEN patched THEN 'patched'
            WHEN country_name <> name THEN 'trimmed'
            ELSE 'kept' END AS status
FROM master_repaired
