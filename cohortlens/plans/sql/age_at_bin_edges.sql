WITH persons AS (
  SELECT 'person' AS cohort, person_id, CASE WHEN year_of_birth IS NOT NULL THEN CAST(make_date(CAST(year_of_birth AS INT), 1, 1)
      + to_months(CAST(coalesce(month_of_birth, 1) AS INT) - 1) + to_days(CAST(coalesce(day_of_birth, 1) AS INT) - 1) AS DATE)
    ELSE CAST(birth_datetime AS DATE) END AS birth_date FROM person
  UNION ALL SELECT 'transfer_person', person_id, CASE WHEN year_of_birth IS NOT NULL THEN CAST(make_date(CAST(year_of_birth AS INT), 1, 1)
      + to_months(CAST(coalesce(month_of_birth, 1) AS INT) - 1) + to_days(CAST(coalesce(day_of_birth, 1) AS INT) - 1) AS DATE)
    ELSE CAST(birth_datetime AS DATE) END FROM transfer_person
),
anchors AS (
  SELECT 'person' AS cohort, person_id, max(visit_start_date) AS anchor_date FROM visit_occurrence GROUP BY person_id
  UNION ALL SELECT 'transfer_person', person_id, max(visit_start_date) FROM transfer_visit GROUP BY person_id
)
SELECT cohort, person_id, CAST(datediff('day', birth_date, anchor_date) AS INT) AS age_days,
  datediff('day', birth_date, anchor_date) / 365.0 AS age_at_last_visit, 1 AS age_bin
FROM persons JOIN anchors USING (cohort, person_id)
WHERE datediff('day', birth_date, anchor_date) IN (21900, 29200)
