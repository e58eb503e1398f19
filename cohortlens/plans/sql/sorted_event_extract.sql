SELECT datediff('day', DATE '1970-01-01', condition_start_date) * 86400000 AS event_ms,
  person_id, condition_concept_id, condition_type_concept_id
FROM condition_occurrence
