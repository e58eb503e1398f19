WITH anchors AS (
  SELECT person_id, max(visit_start_date) AS anchor_date
  FROM visit_occurrence WHERE visit_start_date IS NOT NULL GROUP BY person_id
), wins(time_window, lo, hi) AS (VALUES ('past', -100000, -360), ('present', -360, 180)),
events AS (
  SELECT person_id, visit_start_date AS d, visit_concept_id AS concept_id FROM visit_occurrence
  UNION ALL SELECT person_id, condition_start_date, condition_concept_id FROM condition_occurrence
  UNION ALL SELECT person_id, procedure_date, procedure_concept_id FROM procedure_occurrence
  UNION ALL SELECT person_id, drug_exposure_start_date, drug_concept_id FROM drug_exposure
),
hits AS (
  SELECT DISTINCT e.person_id, w.time_window, s.category
  FROM events e JOIN anchors a USING (person_id)
  JOIN wins w ON datediff('day', a.anchor_date, e.d) > w.lo AND datediff('day', a.anchor_date, e.d) <= w.hi
  JOIN concept_set s ON s.concept_id = e.concept_id
  WHERE e.d IS NOT NULL AND e.concept_id IS NOT NULL
),
presence AS (
  SELECT DISTINCT h.person_id, h.time_window, t.score, t.group_no
  FROM hits h JOIN score_term t ON t.category = h.category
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
learned AS (SELECT DISTINCT score FROM score_term WHERE score NOT IN (SELECT score FROM score_term WHERE weight IS NOT NULL)),
lgroups AS (SELECT DISTINCT score, CAST(group_no AS INT) AS group_no FROM score_term WHERE score IN (SELECT score FROM learned)),
train AS (SELECT person_id, age_bin, died_after_last_visit AS y FROM cohort_binned WHERE anchor_date IS NOT NULL AND age_bin IS NOT NULL),
bins(age_bin) AS (VALUES (0), (1), (2)),
class_n AS (SELECT age_bin, count_if(y = 1) AS n1, count_if(y <> 1) AS n0 FROM train GROUP BY age_bin),
hits_n AS (
  SELECT t.age_bin, p.score, p.time_window, CAST(p.group_no AS INT) AS group_no,
    count_if(t.y = 1) AS s1, count_if(t.y <> 1) AS s0
  FROM presence p JOIN train t USING (person_id) GROUP BY ALL
),
weights AS (
  SELECT g.score, w.time_window, b.age_bin, g.group_no,
    coalesce(CAST(h.s1 AS DOUBLE) / nullif(c.n1, 0), 0.0) - coalesce(CAST(h.s0 AS DOUBLE) / nullif(c.n0, 0), 0.0) AS weight
  FROM lgroups g CROSS JOIN wins w CROSS JOIN bins b
  LEFT JOIN class_n c ON c.age_bin = b.age_bin
  LEFT JOIN hits_n h ON h.age_bin = b.age_bin AND h.score = g.score AND h.time_window = w.time_window AND h.group_no = g.group_no
),
grid AS (SELECT c.person_id, c.age_bin, l.score, w.time_window FROM cohort_binned c, learned l, wins w),
sums AS (
  SELECT g.person_id, g.score, g.time_window, sum(wt.weight) AS v
  FROM grid g JOIN presence p ON p.person_id = g.person_id AND p.score = g.score AND p.time_window = g.time_window
  JOIN weights wt ON wt.score = g.score AND wt.time_window = g.time_window AND wt.age_bin = g.age_bin
    AND wt.group_no = p.group_no
  GROUP BY ALL
)
SELECT g.person_id, g.score, g.time_window, coalesce(s.v, 0.0) AS score_value
FROM grid g LEFT JOIN sums s USING (person_id, score, time_window)
