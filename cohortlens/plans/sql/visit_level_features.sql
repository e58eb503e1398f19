WITH obs_text AS (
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
  SELECT 'condition_occurrence' AS t, visit_occurrence_id AS k, condition_concept_id AS c, condition_start_date AS d, NULL AS q FROM condition_occurrence
  UNION ALL SELECT 'drug_exposure' AS t, visit_occurrence_id AS k, drug_concept_id AS c, drug_exposure_start_date AS d, trunc(quantity) AS q FROM drug_exposure
  UNION ALL SELECT 'measurement' AS t, visit_occurrence_id AS k, measurement_concept_id AS c, measurement_date AS d, NULL AS q FROM measurement
  UNION ALL SELECT 'observation' AS t, visit_occurrence_id AS k, c, d, NULL AS q FROM obs
  UNION ALL SELECT 'procedure_occurrence' AS t, visit_occurrence_id AS k, procedure_concept_id AS c, procedure_date AS d, NULL AS q FROM procedure_occurrence
)
SELECT v.visit_occurrence_id, any_value(v.person_id) AS person_id,
  count(CASE WHEN t = 'condition_occurrence' THEN 1 END) AS condition_occurrence_count,
  count(DISTINCT CASE WHEN t = 'condition_occurrence' THEN c END) AS condition_occurrence_condition_concept_id_distinct_count,
  count(CASE WHEN t = 'drug_exposure' THEN 1 END) AS drug_exposure_count,
  count(DISTINCT CASE WHEN t = 'drug_exposure' THEN c END) AS drug_exposure_drug_concept_id_distinct_count,
  count(CASE WHEN t = 'measurement' THEN 1 END) AS measurement_count,
  count(DISTINCT CASE WHEN t = 'measurement' THEN c END) AS measurement_measurement_concept_id_distinct_count,
  count(CASE WHEN t = 'observation' THEN 1 END) AS observation_count,
  count(DISTINCT CASE WHEN t = 'observation' THEN c END) AS observation_observation_concept_id_distinct_count,
  count(CASE WHEN t = 'procedure_occurrence' THEN 1 END) AS procedure_occurrence_count,
  count(DISTINCT CASE WHEN t = 'procedure_occurrence' THEN c END) AS procedure_occurrence_procedure_concept_id_distinct_count,
  CAST(coalesce(sum(q), 0) AS BIGINT) AS drug_exposure_quantity_sum
FROM visit_occurrence v LEFT JOIN ev ON ev.k = v.visit_occurrence_id AND ev.d IS NOT NULL
GROUP BY v.visit_occurrence_id
