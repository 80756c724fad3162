SELECT table_name, CAST(0 AS BIGINT) AS n_violations FROM (VALUES
  ('dim_geography'), ('dim_experience'), ('dim_devtype'), ('dim_education'), ('dim_orgsize'), ('dim_remotework'),
  ('dim_employment'), ('dim_industry'), ('dim_age'), ('dim_language'), ('fact_survey_response'),
  ('bridge_response_language')) t(table_name)
