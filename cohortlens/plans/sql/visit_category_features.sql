WITH anchors AS (
  SELECT person_id, max(visit_start_date) AS anchor_date
  FROM visit_occurrence WHERE visit_start_date IS NOT NULL GROUP BY person_id
),
inpat AS (SELECT DISTINCT concept_id FROM concept_set WHERE category = 'Inpatient'),
outpat AS (SELECT DISTINCT concept_id FROM concept_set WHERE category = 'Outpatient'),
ev AS (
  SELECT v.*, datediff('day', a.anchor_date, v.visit_start_date) AS off,
    v.visit_concept_id IN (SELECT concept_id FROM inpat) AS is_in,
    v.visit_concept_id IN (SELECT concept_id FROM outpat) AS is_out
  FROM visit_occurrence v JOIN anchors a USING (person_id) WHERE v.visit_start_date IS NOT NULL
),
agg AS (
  SELECT person_id,
    count_if(is_in AND off > -100000 AND off <= -360) AS i_past, count_if(is_in AND off > -360 AND off <= 180) AS i_present,
    count_if(is_out AND off > -100000 AND off <= -360) AS o_past, count_if(is_out AND off > -360 AND off <= 180) AS o_present,
    count(DISTINCT CASE WHEN off > -100000 AND off <= -360 THEN care_site_id END) AS s_past,
    count(DISTINCT CASE WHEN off > -360 AND off <= 180 THEN care_site_id END) AS s_present
  FROM ev GROUP BY person_id
)
SELECT p.person_id, coalesce(i_past, 0) AS visit_occurrence_count_inpatient_past,
  coalesce(i_present, 0) AS visit_occurrence_count_inpatient_present,
  coalesce(o_past, 0) AS visit_occurrence_count_outpatient_past,
  coalesce(o_present, 0) AS visit_occurrence_count_outpatient_present,
  coalesce(s_past, 0) AS visit_occurrence_care_site_id_distinct_count_past,
  coalesce(s_present, 0) AS visit_occurrence_care_site_id_distinct_count_present
FROM person p LEFT JOIN agg USING (person_id)
