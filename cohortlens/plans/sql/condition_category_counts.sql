WITH anchors AS (
  SELECT person_id, max(visit_start_date) AS anchor_date
  FROM visit_occurrence WHERE visit_start_date IS NOT NULL GROUP BY person_id
), wins(time_window, lo, hi) AS (VALUES ('past', -100000, -360), ('present', -360, 180)),
pairs AS (SELECT DISTINCT category, concept_id FROM concept_set),
ev AS (
  SELECT e.person_id, w.time_window, e.condition_concept_id AS concept_id
  FROM condition_occurrence e JOIN anchors a USING (person_id)
  JOIN wins w ON datediff('day', a.anchor_date, e.condition_start_date) > w.lo AND datediff('day', a.anchor_date, e.condition_start_date) <= w.hi
  WHERE e.condition_start_date IS NOT NULL AND e.person_id IN (SELECT person_id FROM person)
)
SELECT person_id, time_window, category, count(*) AS row_count FROM ev JOIN pairs USING (concept_id) GROUP BY ALL
