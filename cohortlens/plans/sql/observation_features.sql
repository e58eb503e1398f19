WITH anchors AS (
  SELECT person_id, max(visit_start_date) AS anchor_date
  FROM visit_occurrence WHERE visit_start_date IS NOT NULL GROUP BY person_id
),
obs_text AS (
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
),
obs_ok AS (SELECT * FROM obs_typed WHERE concept_valid AND date_valid),
ev AS (
  SELECT e.*, datediff('day', a.anchor_date, e.observation_date) AS off
  FROM obs_ok e JOIN anchors a USING (person_id) WHERE e.observation_date IS NOT NULL
),
agg AS (
  SELECT person_id,
    count_if(off > -100000 AND off <= -360) AS c_past,
    count_if(off > -360 AND off <= 180) AS c_present,
    count(DISTINCT CASE WHEN off > -100000 AND off <= -360 THEN observation_concept_id END) AS d_past,
    count(DISTINCT CASE WHEN off > -360 AND off <= 180 THEN observation_concept_id END) AS d_present,
    -min(CASE WHEN off > -100000 AND off <= -360 THEN off END) AS u_past,
    -min(CASE WHEN off > -360 AND off <= 180 THEN off END) AS u_present
  FROM ev GROUP BY person_id
)
SELECT p.person_id, coalesce(c_past, 0) AS observation_count_past, coalesce(c_present, 0) AS observation_count_present,
  coalesce(d_past, 0) AS observation_observation_concept_id_distinct_count_past,
  coalesce(d_present, 0) AS observation_observation_concept_id_distinct_count_present,
  CAST(coalesce(u_past, 0) AS DOUBLE) AS observation_duration_past,
  CAST(coalesce(u_present, 0) AS DOUBLE) AS observation_duration_present
FROM person p LEFT JOIN agg USING (person_id)
