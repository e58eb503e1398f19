SELECT 'visit_occurrence' AS table_name, count(*) AS rows_total, count_if(visit_start_date IS NULL) AS undated_rows,
  count_if(visit_concept_id IS NULL) AS no_concept_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM visit_occurrence)) AS duplicate_rows,
  count_if(person_id NOT IN (SELECT person_id FROM person)) AS unknown_person_rows
FROM visit_occurrence
UNION ALL
SELECT 'condition_occurrence' AS table_name, count(*) AS rows_total, count_if(condition_start_date IS NULL) AS undated_rows,
  count_if(condition_concept_id IS NULL) AS no_concept_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM condition_occurrence)) AS duplicate_rows,
  count_if(person_id NOT IN (SELECT person_id FROM person)) AS unknown_person_rows
FROM condition_occurrence
UNION ALL
SELECT 'drug_exposure' AS table_name, count(*) AS rows_total, count_if(drug_exposure_start_date IS NULL) AS undated_rows,
  count_if(drug_concept_id IS NULL) AS no_concept_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM drug_exposure)) AS duplicate_rows,
  count_if(person_id NOT IN (SELECT person_id FROM person)) AS unknown_person_rows
FROM drug_exposure
UNION ALL
SELECT 'measurement' AS table_name, count(*) AS rows_total, count_if(measurement_date IS NULL) AS undated_rows,
  count_if(measurement_concept_id IS NULL) AS no_concept_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM measurement)) AS duplicate_rows,
  count_if(person_id NOT IN (SELECT person_id FROM person)) AS unknown_person_rows
FROM measurement
UNION ALL
SELECT 'procedure_occurrence' AS table_name, count(*) AS rows_total, count_if(procedure_date IS NULL) AS undated_rows,
  count_if(procedure_concept_id IS NULL) AS no_concept_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM procedure_occurrence)) AS duplicate_rows,
  count_if(person_id NOT IN (SELECT person_id FROM person)) AS unknown_person_rows
FROM procedure_occurrence
UNION ALL
SELECT 'observation_period' AS table_name, count(*) AS rows_total, count_if(observation_period_end_date IS NULL) AS undated_rows,
  count_if(period_type_concept_id IS NULL) AS no_concept_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM observation_period)) AS duplicate_rows,
  count_if(person_id NOT IN (SELECT person_id FROM person)) AS unknown_person_rows
FROM observation_period
UNION ALL
SELECT 'death' AS table_name, count(*) AS rows_total, count_if(death_date IS NULL) AS undated_rows,
  count_if(cause_concept_id IS NULL) AS no_concept_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM death)) AS duplicate_rows,
  count_if(person_id NOT IN (SELECT person_id FROM person)) AS unknown_person_rows
FROM death
UNION ALL
SELECT 'observation' AS table_name, count(*) AS rows_total, count_if(trim(observation_date) IS NULL OR trim(observation_date) = '' OR NOT regexp_matches(trim(observation_date), '^[0-9]{4}.[0-9]{2}.[0-9]{2}')) AS undated_rows,
  count_if(trim(observation_concept_id) IS NULL OR trim(observation_concept_id) = '' OR NOT regexp_matches(trim(observation_concept_id), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')) AS no_concept_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM observation)) AS duplicate_rows,
  count_if(person_id NOT IN (SELECT person_id FROM person)) AS unknown_person_rows
FROM observation
