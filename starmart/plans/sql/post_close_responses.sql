SELECT DISTINCT s.ResponseId AS response_id, s.submitted_at,
       s.ResponseId IN (SELECT response_id FROM facts) AS is_fact
FROM survey_distinct s WHERE s.submitted_at >= TIMESTAMPTZ '2026-06-15 00:00:00+00'
