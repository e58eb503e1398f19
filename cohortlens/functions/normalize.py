"""Typing raw text cells as integers and dates with built-in column expressions.

Extracts hand over ids and dates as text with blanks, decimals ("12.0"), other separators
("2019/02/03"), a time of day, impossible days ("2019-02-30") and junk ("n/a"). These functions
return Spark `Column`s, so the work stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
PLAIN_INTEGER = r"^[+-]?[0-9]+$"
# A number in parts: sign, digits before and after the point, exponent.
NUMBER_PARTS = r"^([+-]?)([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?$"
# Year, month and day digits at characters 1-4, 6-7 and 9-10, any separators, anything after.
DATE_PATTERN = r"(?s)^[0-9]{4}.[0-9]{2}.[0-9]{2}"
WHITE_SPACE = " \t\n\x0b\f\r"


def _trimmed(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.trim(c.cast("string"), F.lit(WHITE_SPACE))


def is_blank(c) -> Column:
    """True for null or nothing but white space."""
    t = _trimmed(c)
    return t.isNull() | (t == "")


def integer_text_valid(c) -> Column:
    """True for null, blank or a decimal number; false for anything else."""
    t = _trimmed(c)
    return F.when(t.isNull() | (t == ""), F.lit(True)).otherwise(t.rlike(NUMBER_PATTERN))


def parse_integer_text(c) -> Column:
    """The number in the text truncated toward zero as BIGINT ("-2.7" -> -2, "4.5e3" -> 4500);
    null for blank or unreadable text."""
    t = _trimmed(c)
    # The point is moved in the text by the exponent; the digits before it are the answer, and no
    # rounding takes place. Beyond 40 places either way, the result is 0 or no BIGINT anyhow.
    sign, before, after, exponent = (F.regexp_extract(t, NUMBER_PARTS, part) for part in range(1, 5))
    shift = F.when(exponent == "", 0).otherwise(F.coalesce(
        exponent.try_cast("int"), F.when(exponent.startswith("-"), -10**6).otherwise(10**6)))
    digits = F.concat(before, after)
    point = F.length(before) + shift
    zeros = F.repeat(F.lit("0"), F.greatest(F.least(point - F.length(digits), F.lit(40)), F.lit(0)))
    whole = F.ltrim(F.concat(F.substr(digits, F.lit(1), F.greatest(point, F.lit(0))), zeros), F.lit("0"))
    value = F.when(whole == "", F.lit(0).cast("bigint")).otherwise(F.concat(sign, whole).try_cast("bigint"))
    # Nearly all cells are plain digits, which need no taking apart.
    return F.when(t.rlike(PLAIN_INTEGER), t.try_cast("bigint")).when(t.rlike(NUMBER_PATTERN), value)


def date_text_valid(c) -> Column:
    """True for null, blank or text with year, month and day digits in place."""
    t = _trimmed(c)
    return F.when(t.isNull() | (t == ""), F.lit(True)).otherwise(t.rlike(DATE_PATTERN))


def date_from_parts(year, month=None, day=None) -> Column:
    """year-01-01 plus (month - 1) months plus (day - 1) days; null parts count as 1, so
    out-of-range parts roll over (month 13 -> January next year, Feb 30 -> Mar 2 or Mar 1)."""
    y = F.col(year) if isinstance(year, str) else year
    m = F.coalesce(F.col(month) if isinstance(month, str) else month, F.lit(1)) if month is not None else F.lit(1)
    d = F.coalesce(F.col(day) if isinstance(day, str) else day, F.lit(1)) if day is not None else F.lit(1)
    y = y.cast("int")
    first = F.when(y.between(0, 9999), F.make_date(y, F.lit(1), F.lit(1)))
    return F.date_add(F.add_months(first, (m - 1).cast("int")), (d - 1).cast("int"))


def parse_date_text(c) -> Column:
    """The date in the text, rolling impossible days over; null for blank or unreadable text."""
    t = _trimmed(c)
    y = F.substring(t, 1, 4).cast("int")
    m = F.substring(t, 6, 2).cast("int")
    d = F.substring(t, 9, 2).cast("int")
    return F.when(t.rlike(DATE_PATTERN), date_from_parts(y, m, d))


def epoch_millis(date_col) -> Column:
    """A DATE as milliseconds since 1970-01-01 at UTC midnight."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return (F.unix_date(c).cast("bigint") * F.lit(86400000))
