SELECT person_id, condition_start_date AS event_date, condition_concept_id AS concept_id,
  condition_type_concept_id AS type_concept_id
FROM condition_occurrence WHERE condition_start_date IS NOT NULL
