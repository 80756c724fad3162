SELECT ResponseId AS response_id, CAST(count(*) AS BIGINT) AS n_copies,
       count(DISTINCT (ResponseId, submitted_at, MainBranch, Age, Employment, RemoteWork, EdLevel, YearsCodePro, DevType,
                       OrgSize, Industry, Country, Currency, CompTotal, ConvertedCompYearly, LanguageHaveWorkedWith,
                       LanguageWantToWorkWith, ToolsTechHaveWorkedWith)) = 1 AS identical
FROM survey_responses GROUP BY ResponseId HAVING count(*) > 1
