WITH anchors AS (
  SELECT person_id, max(visit_start_date) AS anchor_date
  FROM visit_occurrence WHERE visit_start_date IS NOT NULL GROUP BY person_id
),
wins(time_window, lo, hi) AS (VALUES ('last_6_months', -180, 0), ('years_5_to_3', -1800, -1080), ('until_last_visit', -100000, 0)),
obs_text AS (
  SELECT *, trim(observation_concept_id) AS tc, trim(observation_date) AS td FROM observation
),
obs AS (
  SELECT person_id, visit_occurrence_id,
    CAST(trunc(TRY_CAST(tc AS DOUBLE)) AS BIGINT) AS c,
    CASE WHEN regexp_matches(td, '^[0-9]{4}.[0-9]{2}.[0-9]{2}') THEN CAST(make_date(CAST(substr(td, 1, 4) AS INT), 1, 1)
      + to_months(CAST(substr(td, 6, 2) AS INT) - 1) + to_days(CAST(substr(td, 9, 2) AS INT) - 1) AS DATE) END AS d
  FROM obs_text
  WHERE (tc IS NULL OR tc = '' OR regexp_matches(tc, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'))
    AND (td IS NULL OR td = '' OR regexp_matches(td, '^[0-9]{4}.[0-9]{2}.[0-9]{2}'))
),
ev AS (
  SELECT 'visit_occurrence' AS t, person_id AS k, visit_concept_id AS c, visit_start_date AS d FROM visit_occurrence
  UNION ALL SELECT 'condition_occurrence' AS t, person_id AS k, condition_concept_id AS c, condition_start_date AS d FROM condition_occurrence
  UNION ALL SELECT 'observation_period' AS t, person_id AS k, period_type_concept_id AS c, observation_period_end_date AS d FROM observation_period
  UNION ALL SELECT 'observation' AS t, person_id AS k, c, d FROM obs
  UNION ALL SELECT 'measurement' AS t, person_id AS k, measurement_concept_id AS c, measurement_date AS d FROM measurement
  UNION ALL SELECT 'procedure_occurrence' AS t, person_id AS k, procedure_concept_id AS c, procedure_date AS d FROM procedure_occurrence
  UNION ALL SELECT 'drug_exposure' AS t, person_id AS k, drug_concept_id AS c, drug_exposure_start_date AS d FROM drug_exposure
),
off AS (
  SELECT k, t, c, datediff('day', a.anchor_date, d) AS off FROM ev JOIN anchors a ON a.person_id = k WHERE d IS NOT NULL
)
SELECT p.person_id, w.time_window,
  CAST(coalesce(-min(CASE WHEN t = 'visit_occurrence' THEN off END), 0) AS DOUBLE) AS visit_occurrence_duration,
  count(CASE WHEN t = 'visit_occurrence' THEN 1 END) AS visit_occurrence_count,
  count(DISTINCT CASE WHEN t = 'visit_occurrence' THEN c END) AS visit_occurrence_visit_concept_id_distinct_count,
  CAST(coalesce(-min(CASE WHEN t = 'condition_occurrence' THEN off END), 0) AS DOUBLE) AS condition_occurrence_duration,
  count(CASE WHEN t = 'condition_occurrence' THEN 1 END) AS condition_occurrence_count,
  count(DISTINCT CASE WHEN t = 'condition_occurrence' THEN c END) AS condition_occurrence_condition_concept_id_distinct_count,
  CAST(coalesce(-min(CASE WHEN t = 'observation_period' THEN off END), 0) AS DOUBLE) AS observation_period_duration,
  count(CASE WHEN t = 'observation_period' THEN 1 END) AS observation_period_count,
  count(DISTINCT CASE WHEN t = 'observation_period' THEN c END) AS observation_period_period_type_concept_id_distinct_count,
  CAST(coalesce(-min(CASE WHEN t = 'observation' THEN off END), 0) AS DOUBLE) AS observation_duration,
  count(CASE WHEN t = 'observation' THEN 1 END) AS observation_count,
  count(DISTINCT CASE WHEN t = 'observation' THEN c END) AS observation_observation_concept_id_distinct_count,
  CAST(coalesce(-min(CASE WHEN t = 'measurement' THEN off END), 0) AS DOUBLE) AS measurement_duration,
  count(CASE WHEN t = 'measurement' THEN 1 END) AS measurement_count,
  count(DISTINCT CASE WHEN t = 'measurement' THEN c END) AS measurement_measurement_concept_id_distinct_count,
  CAST(coalesce(-min(CASE WHEN t = 'procedure_occurrence' THEN off END), 0) AS DOUBLE) AS procedure_occurrence_duration,
  count(CASE WHEN t = 'procedure_occurrence' THEN 1 END) AS procedure_occurrence_count,
  count(DISTINCT CASE WHEN t = 'procedure_occurrence' THEN c END) AS procedure_occurrence_procedure_concept_id_distinct_count,
  CAST(coalesce(-min(CASE WHEN t = 'drug_exposure' THEN off END), 0) AS DOUBLE) AS drug_exposure_duration,
  count(CASE WHEN t = 'drug_exposure' THEN 1 END) AS drug_exposure_count,
  count(DISTINCT CASE WHEN t = 'drug_exposure' THEN c END) AS drug_exposure_drug_concept_id_distinct_count
FROM person p CROSS JOIN wins w LEFT JOIN off ON off.k = p.person_id AND off.off > w.lo AND off.off <= w.hi
GROUP BY p.person_id, w.time_window
