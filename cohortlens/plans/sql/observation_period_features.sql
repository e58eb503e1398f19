WITH anchors AS (
  SELECT person_id, max(visit_start_date) AS anchor_date
  FROM visit_occurrence WHERE visit_start_date IS NOT NULL GROUP BY person_id
),
ev AS (
  SELECT e.*, datediff('day', a.anchor_date, e.observation_period_end_date) AS off
  FROM observation_period e JOIN anchors a USING (person_id) WHERE e.observation_period_end_date IS NOT NULL
),
agg AS (
  SELECT person_id,
    count_if(off > -100000 AND off <= -360) AS c_past,
    count_if(off > -360 AND off <= 180) AS c_present,
    count(DISTINCT CASE WHEN off > -100000 AND off <= -360 THEN period_type_concept_id END) AS d_past,
    count(DISTINCT CASE WHEN off > -360 AND off <= 180 THEN period_type_concept_id END) AS d_present,
    -min(CASE WHEN off > -100000 AND off <= -360 THEN off END) AS u_past,
    -min(CASE WHEN off > -360 AND off <= 180 THEN off END) AS u_present
  FROM ev GROUP BY person_id
)
SELECT p.person_id, coalesce(c_past, 0) AS observation_period_count_past,
  coalesce(d_past, 0) AS observation_period_period_type_concept_id_distinct_count_past,
  CAST(coalesce(u_past, 0) AS DOUBLE) AS observation_period_duration_past,
  coalesce(c_present, 0) AS observation_period_count_present,
  coalesce(d_present, 0) AS observation_period_period_type_concept_id_distinct_count_present,
  CAST(coalesce(u_present, 0) AS DOUBLE) AS observation_period_duration_present
FROM person p LEFT JOIN agg USING (person_id)
