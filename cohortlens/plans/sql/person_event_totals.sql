WITH u AS (
  SELECT person_id, 'v' AS s FROM visit_occurrence UNION ALL SELECT person_id, 'c' FROM condition_occurrence
  UNION ALL SELECT person_id, 'd' FROM drug_exposure UNION ALL SELECT person_id, 'm' FROM measurement
  UNION ALL SELECT person_id, 'o' FROM observation UNION ALL SELECT person_id, 'p' FROM procedure_occurrence
)
SELECT person_id, count_if(s = 'v') AS visits, count_if(s = 'c') AS conditions, count_if(s = 'd') AS drugs,
  count_if(s = 'm') AS measurements, count_if(s = 'o') AS observations, count_if(s = 'p') AS procedures,
  count(*) AS total
FROM u GROUP BY person_id
