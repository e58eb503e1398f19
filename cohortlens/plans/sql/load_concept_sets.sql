SELECT DISTINCT category, lower(regexp_replace(category, '[^A-Za-z0-9]', '_', 'g')) AS slug, concept_id
FROM concept_set
