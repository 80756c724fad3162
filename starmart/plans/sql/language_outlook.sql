, entries AS (
    SELECT DISTINCT ResponseId, list, trim(e, E' \t\n\r 　  ') AS language_name
    FROM (
        SELECT ResponseId, 'have' AS list, unnest(string_split(LanguageHaveWorkedWith, ';')) AS e FROM survey_distinct
        UNION ALL
        SELECT ResponseId, 'want', unnest(string_split(LanguageWantToWorkWith, ';')) FROM survey_distinct
    )
    WHERE trim(e, E' \t\n\r 　  ') <> ''
), per_answer AS (
    SELECT ResponseId, language_name, bool_or(list = 'have') AS has, bool_or(list = 'want') AS wants
    FROM entries GROUP BY ALL
)
SELECT language_name, count(*) FILTER (has) AS n_have, count(*) FILTER (wants) AS n_want,
       count(*) FILTER (has AND wants) AS n_keep,
       count(*) FILTER (has AND wants) / nullif(count(*) FILTER (has), 0) AS admired,
       count(*) FILTER (wants) / (SELECT count(DISTINCT ResponseId) FROM entries) AS desired
FROM per_answer GROUP BY language_name
