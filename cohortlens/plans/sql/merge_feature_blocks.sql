WITH anchors AS (
  SELECT person_id, max(visit_start_date) AS anchor_date
  FROM visit_occurrence WHERE visit_start_date IS NOT NULL GROUP BY person_id
),
c AS (
  SELECT e.person_id, count_if(off > -100000 AND off <= -360) AS cp, count_if(off > -360 AND off <= 180) AS cq
  FROM (SELECT person_id, datediff('day', a.anchor_date, condition_start_date) AS off FROM condition_occurrence
        JOIN anchors a USING (person_id) WHERE condition_start_date IS NOT NULL) e
  GROUP BY e.person_id HAVING cp + cq > 0
),
d AS (
  SELECT e.person_id, count_if(off > -100000 AND off <= -360) AS dp, count_if(off > -360 AND off <= 180) AS dq
  FROM (SELECT person_id, datediff('day', a.anchor_date, drug_exposure_start_date) AS off FROM drug_exposure
        JOIN anchors a USING (person_id) WHERE drug_exposure_start_date IS NOT NULL) e
  GROUP BY e.person_id HAVING dp + dq > 0
)
SELECT coalesce(c.person_id, d.person_id) AS person_id,
  coalesce(cp, 0) AS condition_occurrence_count_past, coalesce(cq, 0) AS condition_occurrence_count_present,
  coalesce(dp, 0) AS drug_exposure_count_past, coalesce(dq, 0) AS drug_exposure_count_present
FROM c FULL OUTER JOIN d ON c.person_id = d.person_id
