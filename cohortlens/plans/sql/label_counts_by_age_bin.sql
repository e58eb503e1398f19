WITH anchors AS (
  SELECT person_id, max(visit_start_date) AS anchor_date
  FROM visit_occurrence WHERE visit_start_date IS NOT NULL GROUP BY person_id
),
births AS (SELECT person_id, CASE WHEN year_of_birth IS NOT NULL THEN CAST(make_date(CAST(year_of_birth AS INT), 1, 1)
      + to_months(CAST(coalesce(month_of_birth, 1) AS INT) - 1) + to_days(CAST(coalesce(day_of_birth, 1) AS INT) - 1) AS DATE)
    ELSE CAST(birth_datetime AS DATE) END AS birth_date FROM person),
offs AS (
  SELECT d.person_id, datediff('day', a.anchor_date, d.death_date) AS dd
  FROM death d JOIN anchors a USING (person_id) WHERE d.death_date IS NOT NULL
),
labels AS (
  SELECT person_id, CASE WHEN count_if(dd > 0 AND dd < 180) > 0 THEN 1
    WHEN count_if(dd > 180 AND dd < 1000) > 0 THEN 2 ELSE 0 END AS label
  FROM offs GROUP BY person_id
),
cohort AS (
  SELECT b.person_id, a.anchor_date, datediff('day', b.birth_date, a.anchor_date) / 365.0 AS age_at_last_visit,
    coalesce(l.label, 0) AS died_after_last_visit
  FROM births b LEFT JOIN anchors a USING (person_id) LEFT JOIN labels l USING (person_id)
),
cohort_binned AS (
  SELECT *, CASE WHEN age_at_last_visit < 60 THEN 0 WHEN age_at_last_visit <= 80 THEN 1
    WHEN age_at_last_visit > 80 THEN 2 END AS age_bin FROM cohort
)
SELECT age_bin, died_after_last_visit, count(*) AS persons FROM cohort_binned GROUP BY ALL
