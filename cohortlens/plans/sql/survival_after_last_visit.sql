WITH anchor AS (SELECT person_id, max(visit_start_date) AS a FROM visit_occurrence WHERE visit_start_date IS NOT NULL GROUP BY 1),
birth AS (
  SELECT person_id, CASE WHEN year_of_birth IS NOT NULL THEN CAST(make_date(CAST(year_of_birth AS INT), 1, 1)
      + to_months(CAST(coalesce(month_of_birth, 1) AS INT) - 1) + to_days(CAST(coalesce(day_of_birth, 1) AS INT) - 1) AS DATE)
    ELSE CAST(birth_datetime AS DATE) END AS b FROM person
),
cohort AS (
  SELECT person_id, a, CASE WHEN a - b < 60 * 365 THEN 0 WHEN a - b <= 80 * 365 THEN 1 WHEN a - b > 80 * 365 THEN 2 END AS age_bin,
    (SELECT max(a) FROM anchor) - a AS followed
  FROM birth JOIN anchor USING (person_id)
),
leaving AS (
  SELECT c.person_id, c.age_bin, c.followed, min(d.death_date - c.a) AS d
  FROM cohort c LEFT JOIN death d ON d.person_id = c.person_id AND d.death_date > c.a AND d.death_date - c.a <= c.followed
  WHERE c.age_bin IS NOT NULL GROUP BY ALL
),
step AS (
  SELECT e.age_bin, e.d AS day, count(*) AS deaths,
    (SELECT count(*) FROM leaving o WHERE o.age_bin = e.age_bin AND coalesce(o.d, o.followed) >= e.d) AS at_risk
  FROM leaving e WHERE e.d IS NOT NULL GROUP BY 1, 2
)
SELECT s.age_bin, CAST(s.day AS INT) AS day, s.at_risk, s.deaths,
  (SELECT product(1 - x.deaths / x.at_risk) FROM step x WHERE x.age_bin = s.age_bin AND x.day <= s.day) AS survival
FROM step s
