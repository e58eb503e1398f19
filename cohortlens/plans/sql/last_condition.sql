WITH anchors AS (
  SELECT person_id, max(visit_start_date) AS anchor_date
  FROM visit_occurrence WHERE visit_start_date IS NOT NULL GROUP BY person_id
), wins(time_window, lo, hi) AS (VALUES ('past', -100000, -360), ('present', -360, 180)),
ev AS (
  SELECT c.person_id, w.time_window, c.condition_concept_id, c.condition_start_date, c.condition_occurrence_id
  FROM condition_occurrence c JOIN anchors a USING (person_id)
  JOIN wins w ON datediff('day', a.anchor_date, c.condition_start_date) > w.lo
    AND datediff('day', a.anchor_date, c.condition_start_date) <= w.hi
  WHERE c.condition_start_date IS NOT NULL AND c.condition_concept_id IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY person_id, time_window
    ORDER BY condition_start_date DESC, condition_occurrence_id DESC, condition_concept_id DESC) AS rn FROM ev
),
last AS (SELECT person_id, time_window, condition_concept_id AS last_defined FROM ranked WHERE rn = 1),
grid AS (SELECT p.person_id, w.time_window FROM person p, wins w),
cats AS (
  SELECT g.person_id, g.time_window, l.last_defined,
    list(DISTINCT s.category ORDER BY s.category) FILTER (WHERE s.category IS NOT NULL) AS cs
  FROM grid g LEFT JOIN last l USING (person_id, time_window)
  LEFT JOIN concept_set s ON s.concept_id = l.last_defined
  GROUP BY g.person_id, g.time_window, l.last_defined
)
SELECT person_id, time_window, last_defined, coalesce(cs, []) AS last_categories FROM cats
