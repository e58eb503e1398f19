WITH anchors AS (
  SELECT person_id, max(visit_start_date) AS anchor_date
  FROM visit_occurrence WHERE visit_start_date IS NOT NULL GROUP BY person_id
),
offs AS (
  SELECT d.person_id, datediff('day', a.anchor_date, d.death_date) AS dd
  FROM death d JOIN anchors a USING (person_id) WHERE d.death_date IS NOT NULL
)
SELECT a.person_id, coalesce(count_if(dd > 0 AND dd < 180), 0) AS early_deaths,
  coalesce(count_if(dd > 180 AND dd < 1000), 0) AS late_deaths
FROM anchors a LEFT JOIN offs o USING (person_id) GROUP BY a.person_id
