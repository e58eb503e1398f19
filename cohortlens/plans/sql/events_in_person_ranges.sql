SELECT r.drug_exposure_id, r.person_id, count(c.condition_occurrence_id) AS condition_count
FROM (
  SELECT DISTINCT drug_exposure_id, person_id, drug_exposure_start_date AS a, drug_exposure_end_date AS b
  FROM drug_exposure WHERE drug_exposure_start_date IS NOT NULL AND drug_exposure_end_date IS NOT NULL
) r
LEFT JOIN condition_occurrence c
  ON c.person_id = r.person_id AND c.condition_start_date > r.a AND c.condition_start_date < r.b
GROUP BY 1, 2
