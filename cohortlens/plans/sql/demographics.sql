WITH anchors AS (
  SELECT person_id, max(visit_start_date) AS anchor_date
  FROM visit_occurrence WHERE visit_start_date IS NOT NULL GROUP BY person_id
)
SELECT p.person_id,
  CASE WHEN gender_concept_id IS NULL THEN NULL WHEN gender_concept_id = 8532 THEN 1 ELSE 0 END AS gender,
  race_concept_id AS race, ethnicity_concept_id AS ethnicity, year_of_birth, month_of_birth,
  datediff('day', DATE '1970-01-01', a.anchor_date) * 86400000 AS visit_end_date
FROM person p LEFT JOIN anchors a USING (person_id)
