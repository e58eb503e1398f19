SELECT person_id,
  coalesce(list(visit_start_date ORDER BY visit_start_date) FILTER (WHERE visit_start_date IS NOT NULL), []) AS visit_dates
FROM visit_occurrence GROUP BY person_id
