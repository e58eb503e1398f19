WITH persons AS (
  SELECT person_id, year_of_birth, month_of_birth, day_of_birth, birth_datetime FROM person
  UNION ALL SELECT person_id, year_of_birth, month_of_birth, day_of_birth, birth_datetime FROM transfer_person
),
visits AS (
  SELECT person_id, visit_start_date AS d, visit_concept_id AS k FROM visit_occurrence WHERE visit_start_date IS NOT NULL
  UNION ALL SELECT person_id, visit_start_date, visit_concept_id FROM transfer_visit WHERE visit_start_date IS NOT NULL
),
anchor AS (SELECT person_id, max(d) AS a FROM visits GROUP BY 1),
birth AS (
  SELECT person_id, CASE WHEN year_of_birth IS NOT NULL THEN CAST(make_date(CAST(year_of_birth AS INT), 1, 1)
      + to_months(CAST(coalesce(month_of_birth, 1) AS INT) - 1) + to_days(CAST(coalesce(day_of_birth, 1) AS INT) - 1) AS DATE)
    ELSE CAST(birth_datetime AS DATE) END AS b FROM persons
),
placed AS (
  SELECT person_id, k, d - a AS off,
    CASE WHEN d - a > -100000 AND d - a <= -360 THEN 'past' WHEN d - a > -360 AND d - a <= 180 THEN 'present' END AS w
  FROM visits JOIN anchor USING (person_id)
),
block AS (
  SELECT person_id, count(*) FILTER (w = 'past') AS c1, count(*) FILTER (w = 'present') AS c2,
    count(DISTINCT k) FILTER (w = 'past') AS k1, count(DISTINCT k) FILTER (w = 'present') AS k2,
    -min(off) FILTER (w = 'past') AS u1, -min(off) FILTER (w = 'present') AS u2
  FROM placed GROUP BY 1
),
matrix AS (
  SELECT (a - b) / 365.0 AS age_at_last_visit, CAST(coalesce(c1, 0) AS DOUBLE) AS visit_count_past,
    CAST(coalesce(c2, 0) AS DOUBLE) AS visit_count_present, CAST(coalesce(k1, 0) AS DOUBLE) AS visit_concept_distinct_count_past,
    CAST(coalesce(k2, 0) AS DOUBLE) AS visit_concept_distinct_count_present,
    CAST(coalesce(u1, 0) AS DOUBLE) AS visit_duration_past, CAST(coalesce(u2, 0) AS DOUBLE) AS visit_duration_present
  FROM birth LEFT JOIN anchor USING (person_id) LEFT JOIN block USING (person_id)
)
SELECT column_name, avg(v) AS mean, stddev_pop(v) AS std, count(v) AS n
FROM matrix UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*))) GROUP BY 1
