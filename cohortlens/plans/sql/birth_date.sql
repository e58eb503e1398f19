SELECT person_id, CASE WHEN year_of_birth IS NOT NULL THEN CAST(make_date(CAST(year_of_birth AS INT), 1, 1)
      + to_months(CAST(coalesce(month_of_birth, 1) AS INT) - 1) + to_days(CAST(coalesce(day_of_birth, 1) AS INT) - 1) AS DATE)
    ELSE CAST(birth_datetime AS DATE) END AS birth_date FROM person
