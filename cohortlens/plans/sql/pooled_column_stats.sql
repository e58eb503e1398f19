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
),
ev AS (
  SELECT e.*, datediff('day', a.anchor_date, e.visit_start_date) AS off
  FROM visit_occurrence e JOIN anchors a USING (person_id) WHERE e.visit_start_date IS NOT NULL
),
agg AS (
  SELECT person_id,
    count_if(off > -100000 AND off <= -360) AS c_past,
    count_if(off > -360 AND off <= 180) AS c_present,
    count(DISTINCT CASE WHEN off > -100000 AND off <= -360 THEN visit_concept_id END) AS d_past,
    count(DISTINCT CASE WHEN off > -360 AND off <= 180 THEN visit_concept_id END) AS d_present,
    -min(CASE WHEN off > -100000 AND off <= -360 THEN off END) AS u_past,
    -min(CASE WHEN off > -360 AND off <= 180 THEN off END) AS u_present
  FROM ev GROUP BY person_id
),
m AS (
  SELECT c.person_id, c.age_at_last_visit,
    CAST(coalesce(c_past, 0) AS DOUBLE) AS visit_count_past, CAST(coalesce(c_present, 0) AS DOUBLE) AS visit_count_present,
    CAST(coalesce(d_past, 0) AS DOUBLE) AS visit_concept_distinct_count_past,
    CAST(coalesce(d_present, 0) AS DOUBLE) AS visit_concept_distinct_count_present,
    CAST(coalesce(u_past, 0) AS DOUBLE) AS visit_duration_past, CAST(coalesce(u_present, 0) AS DOUBLE) AS visit_duration_present
  FROM cohort c LEFT JOIN agg USING (person_id)
)
SELECT 'age_at_last_visit' AS column_name, avg(age_at_last_visit) AS mean, stddev_pop(age_at_last_visit) AS std, count(age_at_last_visit) AS n FROM m
UNION ALL SELECT 'visit_count_past' AS column_name, avg(visit_count_past) AS mean, stddev_pop(visit_count_past) AS std, count(visit_count_past) AS n FROM m
UNION ALL SELECT 'visit_count_present' AS column_name, avg(visit_count_present) AS mean, stddev_pop(visit_count_present) AS std, count(visit_count_present) AS n FROM m
UNION ALL SELECT 'visit_concept_distinct_count_past' AS column_name, avg(visit_concept_distinct_count_past) AS mean, stddev_pop(visit_concept_distinct_count_past) AS std, count(visit_concept_distinct_count_past) AS n FROM m
UNION ALL SELECT 'visit_concept_distinct_count_present' AS column_name, avg(visit_concept_distinct_count_present) AS mean, stddev_pop(visit_concept_distinct_count_present) AS std, count(visit_concept_distinct_count_present) AS n FROM m
UNION ALL SELECT 'visit_duration_past' AS column_name, avg(visit_duration_past) AS mean, stddev_pop(visit_duration_past) AS std, count(visit_duration_past) AS n FROM m
UNION ALL SELECT 'visit_duration_present' AS column_name, avg(visit_duration_present) AS mean, stddev_pop(visit_duration_present) AS std, count(visit_duration_present) AS n FROM m
