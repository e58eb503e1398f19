WITH anchors AS (
  SELECT person_id, max(visit_start_date) AS anchor_date
  FROM visit_occurrence WHERE visit_start_date IS NOT NULL GROUP BY person_id
), wins(time_window, lo, hi) AS (VALUES ('past', -100000, -360), ('present', -360, 180)),
events AS (
  SELECT person_id, visit_start_date AS d, visit_concept_id AS concept_id FROM visit_occurrence
  UNION ALL SELECT person_id, condition_start_date, condition_concept_id FROM condition_occurrence
  UNION ALL SELECT person_id, procedure_date, procedure_concept_id FROM procedure_occurrence
  UNION ALL SELECT person_id, drug_exposure_start_date, drug_concept_id FROM drug_exposure
),
hits AS (
  SELECT DISTINCT e.person_id, w.time_window, s.category
  FROM events e JOIN anchors a USING (person_id)
  JOIN wins w ON datediff('day', a.anchor_date, e.d) > w.lo AND datediff('day', a.anchor_date, e.d) <= w.hi
  JOIN concept_set s ON s.concept_id = e.concept_id
  WHERE e.d IS NOT NULL AND e.concept_id IS NOT NULL
),
presence AS (
  SELECT DISTINCT h.person_id, h.time_window, t.score, t.group_no
  FROM hits h JOIN score_term t ON t.category = h.category
)
SELECT person_id, time_window, score, CAST(group_no AS INT) AS group_no FROM presence
