"""Per-person column expressions: birth date, age, age bin and the gender flag."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.functions.normalize import date_from_parts

FEMALE_CONCEPT = 8532
DAYS_PER_YEAR = 365.0


def birth_date(year="year_of_birth", month="month_of_birth", day="day_of_birth",
               timestamp="birth_datetime") -> Column:
    """From the year with null month or day taken as 1; without a year, the UTC calendar date of
    the birth timestamp; null if both are missing."""
    ts = F.col(timestamp)
    return F.when(F.col(year).isNotNull(), date_from_parts(year, month, day)).otherwise(
        F.to_date(ts)
    )


def age_in_years(birth, anchor) -> Column:
    """Fractional age in 365-day years; null without either date."""
    b = F.col(birth) if isinstance(birth, str) else birth
    a = F.col(anchor) if isinstance(anchor, str) else anchor
    return F.datediff(a, b).cast("double") / F.lit(DAYS_PER_YEAR)


def age_bin(age) -> Column:
    """0 below 60, 1 from 60 through 80 (both included), 2 above 80, null for null."""
    a = F.col(age) if isinstance(age, str) else age
    return (F.when(a < 60, 0).when(a <= 80, 1).when(a > 80, 2)).cast("int")


def gender_flag(concept="gender_concept_id") -> Column:
    """1 for the female concept, 0 for any other value, null for null."""
    c = F.col(concept)
    return F.when(c.isNull(), F.lit(None)).otherwise((c == FEMALE_CONCEPT).cast("int")).cast("int")
