WITH anchors AS (
  SELECT person_id, max(visit_start_date) AS anchor_date
  FROM visit_occurrence WHERE visit_start_date IS NOT NULL GROUP BY person_id
), wins(time_window, lo, hi) AS (VALUES ('past', -100000, -360), ('present', -360, 180))
SELECT c.person_id, c.condition_occurrence_id, c.condition_concept_id, w.time_window,
  CAST(datediff('day', a.anchor_date, c.condition_start_date) AS INT) AS day_offset
FROM condition_occurrence c JOIN anchors a USING (person_id)
JOIN wins w ON datediff('day', a.anchor_date, c.condition_start_date) > w.lo
  AND datediff('day', a.anchor_date, c.condition_start_date) <= w.hi
WHERE c.condition_start_date IS NOT NULL
