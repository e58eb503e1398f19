SELECT person_id, CAST(gap AS INT) AS gap_days FROM (
  SELECT person_id, datediff('day', lag(visit_start_date) OVER (PARTITION BY person_id ORDER BY visit_start_date),
    visit_start_date) AS gap
  FROM visit_occurrence WHERE visit_start_date IS NOT NULL
) WHERE gap IS NOT NULL
