WITH gaps AS (
  SELECT person_id, condition_start_date AS d, datediff('day', lag(condition_start_date) OVER (PARTITION BY person_id ORDER BY condition_start_date), condition_start_date) AS gap
  FROM condition_occurrence WHERE condition_start_date IS NOT NULL
),
pairs AS (
  SELECT person_id, lag(gap) OVER (PARTITION BY person_id ORDER BY d, gap DESC) AS prev, gap
  FROM gaps WHERE gap IS NOT NULL
),
codes AS (
  SELECT person_id, CASE
    WHEN prev = 0 AND gap = 0 THEN 0.0
    WHEN prev = 0 THEN 1.0
    WHEN (gap - prev) / CAST(prev AS DOUBLE) < -0.75 THEN -1.0
    WHEN (gap - prev) / CAST(prev AS DOUBLE) < -0.3333 THEN -0.5
    WHEN (gap - prev) / CAST(prev AS DOUBLE) < 0.5 THEN 0.0
    WHEN (gap - prev) / CAST(prev AS DOUBLE) < 3 THEN 0.5
    ELSE 1.0 END AS code
  FROM pairs WHERE prev IS NOT NULL
),
freq AS (
  SELECT person_id, code, count(*) AS n, row_number() OVER (PARTITION BY person_id ORDER BY count(*) DESC, code ASC) AS rk
  FROM codes GROUP BY person_id, code
)
SELECT p.person_id, CAST(f.code AS DOUBLE) AS condition_occurrence_time_lag_rel_diff_most_freq
FROM person p LEFT JOIN freq f ON f.person_id = p.person_id AND f.rk = 1
