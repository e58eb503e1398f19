WITH ids AS (SELECT category, count(DISTINCT concept_id) AS n FROM concept_set GROUP BY category)
SELECT DISTINCT t.score, CAST(t.group_no AS INT) AS group_no, t.category, i.n IS NOT NULL AS known,
  CAST(coalesce(i.n, 0) AS BIGINT) AS n_ids, t.weight IS NULL AS is_learned
FROM score_term t LEFT JOIN ids i USING (category)
