WITH used AS (SELECT DISTINCT condition_concept_id AS concept_id FROM condition_occurrence
  WHERE condition_concept_id IS NOT NULL),
tagged AS (
  SELECT u.concept_id, list(DISTINCT s.category ORDER BY s.category) FILTER (WHERE s.category IS NOT NULL) AS categories
  FROM used u LEFT JOIN concept_set s ON s.concept_id = u.concept_id GROUP BY u.concept_id
)
SELECT concept_id, coalesce(categories, []) AS categories, CAST(len(coalesce(categories, [])) AS INT) AS n_categories
FROM tagged
