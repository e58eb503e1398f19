SELECT DISTINCT * FROM condition_occurrence
