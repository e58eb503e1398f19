SELECT person_id, count(*) AS condition_count FROM condition_occurrence
WHERE condition_start_date > DATE '2015-01-01' AND condition_start_date < DATE '2020-01-01'
GROUP BY person_id
