WITH obs_text AS (
  SELECT *, trim(observation_concept_id) AS tc, trim(observation_date) AS td FROM observation
),
obs_typed AS (
  SELECT observation_id, person_id, observation_type_concept_id, value_as_number, value_as_string,
    CASE WHEN regexp_matches(tc, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(trunc(CAST(tc AS DOUBLE)) AS BIGINT) END AS observation_concept_id,
    CASE WHEN regexp_matches(td, '^[0-9]{4}.[0-9]{2}.[0-9]{2}') THEN CAST(make_date(CAST(substr(td, 1, 4) AS INT), 1, 1)
      + to_months(CAST(substr(td, 6, 2) AS INT) - 1) + to_days(CAST(substr(td, 9, 2) AS INT) - 1) AS DATE) END AS observation_date,
    (tc IS NULL OR tc = '' OR regexp_matches(tc, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS concept_valid,
    (td IS NULL OR td = '' OR regexp_matches(td, '^[0-9]{4}.[0-9]{2}.[0-9]{2}')) AS date_valid
  FROM obs_text
)
SELECT o.observation_id, o.observation_date AS raw, t.observation_date AS parsed_date, t.date_valid AS valid
FROM observation o POSITIONAL JOIN obs_typed t
