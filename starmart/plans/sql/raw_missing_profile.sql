SELECT 'ResponseId' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE ResponseId IS NULL) AS BIGINT) AS n_missing, CAST(0 AS BIGINT) AS n_padded FROM survey_responses
UNION ALL
SELECT 'submitted_at' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE submitted_at IS NULL) AS BIGINT) AS n_missing, CAST(0 AS BIGINT) AS n_padded FROM survey_responses
UNION ALL
SELECT 'MainBranch' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE MainBranch IS NULL OR MainBranch IN (SELECT tok FROM tokens)) AS BIGINT) AS n_missing, CAST(count(*) FILTER (WHERE MainBranch IS NOT NULL AND MainBranch NOT IN (SELECT tok FROM tokens) AND regexp_replace(MainBranch, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> MainBranch) AS BIGINT) AS n_padded FROM survey_responses
UNION ALL
SELECT 'Age' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE Age IS NULL OR Age IN (SELECT tok FROM tokens)) AS BIGINT) AS n_missing, CAST(count(*) FILTER (WHERE Age IS NOT NULL AND Age NOT IN (SELECT tok FROM tokens) AND regexp_replace(Age, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> Age) AS BIGINT) AS n_padded FROM survey_responses
UNION ALL
SELECT 'Employment' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE Employment IS NULL OR Employment IN (SELECT tok FROM tokens)) AS BIGINT) AS n_missing, CAST(count(*) FILTER (WHERE Employment IS NOT NULL AND Employment NOT IN (SELECT tok FROM tokens) AND regexp_replace(Employment, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> Employment) AS BIGINT) AS n_padded FROM survey_responses
UNION ALL
SELECT 'RemoteWork' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE RemoteWork IS NULL OR RemoteWork IN (SELECT tok FROM tokens)) AS BIGINT) AS n_missing, CAST(count(*) FILTER (WHERE RemoteWork IS NOT NULL AND RemoteWork NOT IN (SELECT tok FROM tokens) AND regexp_replace(RemoteWork, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> RemoteWork) AS BIGINT) AS n_padded FROM survey_responses
UNION ALL
SELECT 'EdLevel' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE EdLevel IS NULL OR EdLevel IN (SELECT tok FROM tokens)) AS BIGINT) AS n_missing, CAST(count(*) FILTER (WHERE EdLevel IS NOT NULL AND EdLevel NOT IN (SELECT tok FROM tokens) AND regexp_replace(EdLevel, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> EdLevel) AS BIGINT) AS n_padded FROM survey_responses
UNION ALL
SELECT 'YearsCodePro' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE YearsCodePro IS NULL OR YearsCodePro IN (SELECT tok FROM tokens)) AS BIGINT) AS n_missing, CAST(count(*) FILTER (WHERE YearsCodePro IS NOT NULL AND YearsCodePro NOT IN (SELECT tok FROM tokens) AND regexp_replace(YearsCodePro, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> YearsCodePro) AS BIGINT) AS n_padded FROM survey_responses
UNION ALL
SELECT 'DevType' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE DevType IS NULL OR DevType IN (SELECT tok FROM tokens)) AS BIGINT) AS n_missing, CAST(count(*) FILTER (WHERE DevType IS NOT NULL AND DevType NOT IN (SELECT tok FROM tokens) AND regexp_replace(DevType, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> DevType) AS BIGINT) AS n_padded FROM survey_responses
UNION ALL
SELECT 'OrgSize' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE OrgSize IS NULL OR OrgSize IN (SELECT tok FROM tokens)) AS BIGINT) AS n_missing, CAST(count(*) FILTER (WHERE OrgSize IS NOT NULL AND OrgSize NOT IN (SELECT tok FROM tokens) AND regexp_replace(OrgSize, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> OrgSize) AS BIGINT) AS n_padded FROM survey_responses
UNION ALL
SELECT 'Industry' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE Industry IS NULL OR Industry IN (SELECT tok FROM tokens)) AS BIGINT) AS n_missing, CAST(count(*) FILTER (WHERE Industry IS NOT NULL AND Industry NOT IN (SELECT tok FROM tokens) AND regexp_replace(Industry, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> Industry) AS BIGINT) AS n_padded FROM survey_responses
UNION ALL
SELECT 'Country' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE Country IS NULL OR Country IN (SELECT tok FROM tokens)) AS BIGINT) AS n_missing, CAST(count(*) FILTER (WHERE Country IS NOT NULL AND Country NOT IN (SELECT tok FROM tokens) AND regexp_replace(Country, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> Country) AS BIGINT) AS n_padded FROM survey_responses
UNION ALL
SELECT 'Currency' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE Currency IS NULL OR Currency IN (SELECT tok FROM tokens)) AS BIGINT) AS n_missing, CAST(count(*) FILTER (WHERE Currency IS NOT NULL AND Currency NOT IN (SELECT tok FROM tokens) AND regexp_replace(Currency, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> Currency) AS BIGINT) AS n_padded FROM survey_responses
UNION ALL
SELECT 'CompTotal' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE CompTotal IS NULL) AS BIGINT) AS n_missing, CAST(0 AS BIGINT) AS n_padded FROM survey_responses
UNION ALL
SELECT 'ConvertedCompYearly' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE ConvertedCompYearly IS NULL) AS BIGINT) AS n_missing, CAST(0 AS BIGINT) AS n_padded FROM survey_responses
UNION ALL
SELECT 'LanguageHaveWorkedWith' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE LanguageHaveWorkedWith IS NULL OR LanguageHaveWorkedWith IN (SELECT tok FROM tokens)) AS BIGINT) AS n_missing, CAST(count(*) FILTER (WHERE LanguageHaveWorkedWith IS NOT NULL AND LanguageHaveWorkedWith NOT IN (SELECT tok FROM tokens) AND regexp_replace(LanguageHaveWorkedWith, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> LanguageHaveWorkedWith) AS BIGINT) AS n_padded FROM survey_responses
UNION ALL
SELECT 'LanguageWantToWorkWith' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE LanguageWantToWorkWith IS NULL OR LanguageWantToWorkWith IN (SELECT tok FROM tokens)) AS BIGINT) AS n_missing, CAST(count(*) FILTER (WHERE LanguageWantToWorkWith IS NOT NULL AND LanguageWantToWorkWith NOT IN (SELECT tok FROM tokens) AND regexp_replace(LanguageWantToWorkWith, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> LanguageWantToWorkWith) AS BIGINT) AS n_padded FROM survey_responses
UNION ALL
SELECT 'ToolsTechHaveWorkedWith' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE ToolsTechHaveWorkedWith IS NULL OR ToolsTechHaveWorkedWith IN (SELECT tok FROM tokens)) AS BIGINT) AS n_missing, CAST(count(*) FILTER (WHERE ToolsTechHaveWorkedWith IS NOT NULL AND ToolsTechHaveWorkedWith NOT IN (SELECT tok FROM tokens) AND regexp_replace(ToolsTechHaveWorkedWith, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> ToolsTechHaveWorkedWith) AS BIGINT) AS n_padded FROM survey_responses
