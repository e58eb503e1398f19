WITH gaps AS (
  SELECT person_id, datediff('day', lag(drug_exposure_start_date) OVER (PARTITION BY person_id ORDER BY drug_exposure_start_date), drug_exposure_start_date) AS gap
  FROM drug_exposure WHERE drug_exposure_start_date IS NOT NULL
),
s AS (
  SELECT person_id, avg(gap) AS m, stddev_pop(gap) AS sd, min(gap) AS lo, max(gap) AS hi
  FROM gaps WHERE gap IS NOT NULL GROUP BY person_id
)
SELECT p.person_id, CAST(m AS DOUBLE) AS drug_exposure_time_lag_mean, CAST(sd AS DOUBLE) AS drug_exposure_time_lag_std,
  CAST(lo AS DOUBLE) AS drug_exposure_time_lag_min, CAST(hi AS DOUBLE) AS drug_exposure_time_lag_max
FROM person p LEFT JOIN s USING (person_id)
