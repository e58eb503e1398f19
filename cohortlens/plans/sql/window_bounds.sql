WITH anchors AS (
  SELECT person_id, max(visit_start_date) AS anchor_date
  FROM visit_occurrence WHERE visit_start_date IS NOT NULL GROUP BY person_id
), wins(time_window, lo, hi) AS (VALUES ('past', -100000, -360), ('present', -360, 180))
SELECT person_id, time_window, CAST(anchor_date + to_days(lo) AS DATE) AS after_date,
  CAST(anchor_date + to_days(hi) AS DATE) AS through_date
FROM anchors, wins
