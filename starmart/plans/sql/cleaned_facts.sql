-- The cleaned survey facts and the geography dimension, restated in DuckDB SQL.
-- Every later reference query selects from these named steps.
tokens(tok) AS (
    -- Values that mark a missing field in the exports.
    VALUES (''), ('NA'), ('N/A'), ('n/a'), ('NULL'), ('null'), ('None'), ('NaN'), ('nan'), ('-NaN'),
           ('-nan'), ('<NA>'), ('#N/A'), ('#NA'), ('#N/A N/A'), ('1.#IND'), ('1.#QNAN'),
           ('-1.#IND'), ('-1.#QNAN')
),
survey AS (
    SELECT
        ResponseId,
        submitted_at,
        CASE WHEN MainBranch IN (SELECT tok FROM tokens) THEN NULL ELSE MainBranch END AS MainBranch,
        CASE WHEN Age IN (SELECT tok FROM tokens) THEN NULL ELSE Age END AS Age,
        CASE WHEN Employment IN (SELECT tok FROM tokens) THEN NULL ELSE Employment END AS Employment,
        CASE WHEN RemoteWork IN (SELECT tok FROM tokens) THEN NULL ELSE RemoteWork END AS RemoteWork,
        CASE WHEN EdLevel IN (SELECT tok FROM tokens) THEN NULL ELSE EdLevel END AS EdLevel,
        CASE WHEN YearsCodePro IN (SELECT tok FROM tokens) THEN NULL ELSE YearsCodePro END AS YearsCodePro,
        CASE WHEN DevType IN (SELECT tok FROM tokens) THEN NULL ELSE DevType END AS DevType,
        CASE WHEN OrgSize IN (SELECT tok FROM tokens) THEN NULL ELSE OrgSize END AS OrgSize,
        CASE WHEN Industry IN (SELECT tok FROM tokens) THEN NULL ELSE Industry END AS Industry,
        CASE WHEN Country IN (SELECT tok FROM tokens) THEN NULL ELSE Country END AS Country,
        CASE WHEN Currency IN (SELECT tok FROM tokens) THEN NULL ELSE Currency END AS Currency,
        CompTotal,
        ConvertedCompYearly,
        CASE WHEN LanguageHaveWorkedWith IN (SELECT tok FROM tokens) THEN NULL ELSE LanguageHaveWorkedWith END AS LanguageHaveWorkedWith,
        CASE WHEN LanguageWantToWorkWith IN (SELECT tok FROM tokens) THEN NULL ELSE LanguageWantToWorkWith END AS LanguageWantToWorkWith,
        CASE WHEN ToolsTechHaveWorkedWith IN (SELECT tok FROM tokens) THEN NULL ELSE ToolsTechHaveWorkedWith END AS ToolsTechHaveWorkedWith
    FROM survey_responses
),
master_typed AS (
    SELECT
        name,
        alpha_3,
        CASE WHEN region IN (SELECT tok FROM tokens) THEN NULL ELSE region END AS region,
        CASE WHEN sub_region IN (SELECT tok FROM tokens) THEN NULL ELSE sub_region END AS sub_region
    FROM country_master
),
master_repaired AS (
    SELECT
        m.alpha_3,
        m.name,
        coalesce(p.replacement, regexp_replace(m.name, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS country_name,
        p.replacement IS NOT NULL AS patched,
        m.region,
        m.sub_region
    FROM master_typed m
    LEFT JOIN name_rules p ON p.source = 'master' AND p.kind = 'patch' AND p.match_value = m.alpha_3
),
cost_named AS (
    SELECT
        c.*,
        coalesce(a.replacement, regexp_replace(c.Country, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS canonical,
        c.Country IN (SELECT match_value FROM name_rules WHERE source = 'cost' AND kind = 'deny') AS denied
    FROM cost_indices c
    LEFT JOIN name_rules a ON a.source = 'cost' AND a.kind = 'alias'
        AND a.match_value = regexp_replace(c.Country, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')
),
geo AS (
    SELECT
        m.country_name,
        m.alpha_3 AS alpha3,
        m.sub_region,
        m.region,
        CAST(c.CostOfLivingIndex AS DECIMAL(6,1)) AS col_index,
        CAST(c.RentIndex AS DECIMAL(6,1)) AS rent_index,
        CAST(c.CostOfLivingPlusRentIndex AS DECIMAL(6,1)) AS col_rent_index,
        CAST(c.GroceriesIndex AS DECIMAL(6,1)) AS groceries_index,
        CAST(c.RestaurantPriceIndex AS DECIMAL(6,1)) AS restaurant_index,
        CAST(c.LocalPurchasingPowerIndex AS DECIMAL(6,1)) AS lpp_index,
        c.CostOfLivingIndex AS col_double
    FROM master_repaired m
    LEFT JOIN (SELECT * FROM cost_named WHERE NOT denied) c ON c.canonical = m.country_name
    WHERE m.region IS NOT NULL AND m.sub_region IS NOT NULL
),
survey_distinct AS (
    SELECT DISTINCT * FROM survey
),
survey_canonical AS (
    SELECT
        s.*,
        coalesce(a.replacement, regexp_replace(s.Country, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS canonical,
        coalesce(s.Country IN (SELECT match_value FROM name_rules WHERE source = 'survey' AND kind = 'deny'), false) AS denied
    FROM survey_distinct s
    LEFT JOIN name_rules a ON a.source = 'survey' AND a.kind = 'alias'
        AND a.match_value = regexp_replace(s.Country, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')
),
entering AS (
    SELECT s.*, g.col_double, g.col_index, g.sub_region, g.region, g.alpha3
    FROM survey_canonical s
    JOIN geo g ON g.country_name = s.canonical
    WHERE s.ConvertedCompYearly IS NOT NULL AND NOT s.denied
),
bounds AS (
    SELECT
        quantile_cont(ConvertedCompYearly, 0.01) AS lo_bound,
        quantile_cont(ConvertedCompYearly, 0.99) AS hi_bound,
        count(*) AS n_before
    FROM entering
),
facts_raw AS (
    SELECT
        e.ResponseId AS response_id,
        e.canonical AS country_name,
        e.sub_region,
        e.region,
        e.alpha3,
        e.col_index,
        CASE
            WHEN e.YearsCodePro IS NULL THEN NULL
            WHEN e.YearsCodePro = 'Less than 1 year' THEN 0
            WHEN e.YearsCodePro = 'More than 50 years' THEN 51
            ELSE CAST(trunc(CAST(e.YearsCodePro AS DOUBLE)) AS INTEGER)
        END AS years,
        regexp_replace(coalesce(e.DevType, 'Unknown'), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS devtype_name,
        regexp_replace(coalesce(e.EdLevel, 'Unknown'), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS education_level,
        regexp_replace(coalesce(e.OrgSize, 'Unknown'), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS org_size,
        regexp_replace(coalesce(e.RemoteWork, 'Unknown'), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS work_mode,
        regexp_replace(coalesce(e.Employment, 'Unknown'), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS employment_status,
        regexp_replace(coalesce(e.Industry, 'Unknown'), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS industry_name,
        regexp_replace(coalesce(e.Age, 'Unknown'), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS age_band,
        CAST(round_even(e.ConvertedCompYearly * 100, 0) / 100 AS DECIMAL(12,2)) AS comp_usd,
        CASE WHEN e.col_double IS NULL OR e.col_double = 0 THEN NULL
             ELSE CAST(round_even((e.ConvertedCompYearly / (e.col_double / 100)) * 100, 0) / 100 AS DECIMAL(12,2))
        END AS comp_adjusted,
        e.LanguageHaveWorkedWith
    FROM entering e, bounds b
    WHERE e.ConvertedCompYearly >= b.lo_bound AND e.ConvertedCompYearly <= b.hi_bound
),
facts AS (
    SELECT
        *,
        CAST(years AS SMALLINT) AS years_code_pro,
        CASE
            WHEN years IS NULL THEN 'Unknown'
            WHEN years <= 2 THEN 'Junior (0-2)'
            WHEN years <= 5 THEN 'Mid (3-5)'
            WHEN years <= 10 THEN 'Senior (6-10)'
            ELSE 'Expert (11+)'
        END AS experience_band
    FROM facts_raw
),
fgv AS (
    SELECT * FROM facts WHERE comp_adjusted IS NOT NULL
),
fact_languages AS (
    SELECT DISTINCT f.response_id, f.country_name, f.region, f.comp_adjusted,
        regexp_replace(t.tok, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS language_name
    FROM facts f, unnest(string_split(f.LanguageHaveWorkedWith, ';')) AS t(tok)
    WHERE regexp_replace(t.tok, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> ''
)
