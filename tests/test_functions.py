"""Column expressions: text typing, birth dates, ages, bins, gender and column-name slugs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortlens.functions.normalize import (
    date_text_valid,
    epoch_millis,
    integer_text_valid,
    parse_date_text,
    parse_integer_text,
)
from cohortlens.functions.persons import age_bin, birth_date, gender_flag
from cohortlens.functions.sqltext import literal
from cohortlens.functions.sqltext import slug


def one_column(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], "x %s" % typ)
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


INTEGER_CASES = [
    ("123", 123, True), (" 123.0 ", 123, True), ("-2.7", -2, True), ("2.9", 2, True), ("4.5e3", 4500, True),
    ("+7", 7, True), (".5", 0, True), ("", None, True), ("   ", None, True), (None, None, True),
    ("\t12\n", 12, True), ("2.9999999999", 2, True), ("-.9", 0, True), ("99999999999999999999", None, True),
    ("9.9999999999e0", 9, True), ("-9.99e1", -99, True), ("1234.5E-2", 12, True), ("1e-400", 0, True),
    ("0.0000000001e12", 100, True), ("9223372036854775807", 2**63 - 1, True), ("-9223372036854775808.9", -2**63, True),
    ("9.223372036854775807e18", 2**63 - 1, True), ("1e19", None, True), ("0e99999999999", 0, True), ("5.", 5, True),
    ("n/a", None, False), ("x12", None, False), ("--", None, False), ("1.2.3", None, False),
]


def test_integer_text(spark):
    values = [c[0] for c in INTEGER_CASES]
    assert one_column(spark, values, parse_integer_text) == [c[1] for c in INTEGER_CASES]
    assert one_column(spark, values, integer_text_valid) == [c[2] for c in INTEGER_CASES]


DATE_CASES = [
    ("2019-02-03", dt.date(2019, 2, 3), True), ("2019/02/03", dt.date(2019, 2, 3), True),
    (" 2019-02-03 10:30:00 ", dt.date(2019, 2, 3), True), ("2019-02-30", dt.date(2019, 3, 2), True),
    ("2020-02-30", dt.date(2020, 3, 1), True), ("2019-13-01", dt.date(2020, 1, 1), True),
    ("\t2019-02-03", dt.date(2019, 2, 3), True),
    ("2019\n02\n03\nat noon", dt.date(2019, 2, 3), True),
    ("", None, True), (None, None, True), ("junk", None, False), ("2019-2-3", None, False),
    ("20190203", None, False),
]


def test_date_text(spark):
    values = [c[0] for c in DATE_CASES]
    assert one_column(spark, values, parse_date_text) == [c[1] for c in DATE_CASES]
    assert one_column(spark, values, date_text_valid) == [c[2] for c in DATE_CASES]


def test_year_zero_is_a_date(spark):
    # Python's dates start at year 1, so the value is compared as text.
    assert one_column(spark, ["0000-03-01"], lambda c: parse_date_text(c).cast("string")) == ["0000-03-01"]


def test_birth_date_rolls_over_and_falls_back(spark):
    rows = [(1950, 6, 15, None), (1945, None, None, None), (2019, 2, 30, None), (2019, 13, 1, None),
            (None, 5, 5, dt.datetime(1930, 1, 1, 23, 59)), (None, None, None, None)]
    df = spark.createDataFrame(rows, "year_of_birth bigint, month_of_birth bigint, day_of_birth bigint, "
                                     "birth_datetime timestamp")
    got = [r[0] for r in df.select(birth_date()).collect()]
    assert got == [dt.date(1950, 6, 15), dt.date(1945, 1, 1), dt.date(2019, 3, 2), dt.date(2020, 1, 1),
                   dt.date(1930, 1, 1), None]


def test_age_bins_include_both_ends_of_the_middle_bin(spark):
    ages = [None, 0.0, 59.999, 60.0, 21900 / 365.0, 80.0, 29200 / 365.0, 80.0001, 120.0]
    assert one_column(spark, ages, age_bin, "double") == [None, 0, 0, 1, 1, 1, 1, 2, 2]


def test_gender_flag(spark):
    df = spark.createDataFrame([(8532,), (8507,), (0,), (None,)], "gender_concept_id bigint")
    assert [r[0] for r in df.select(gender_flag()).collect()] == [1, 0, 0, None]


def test_epoch_millis(spark):
    got = one_column(spark, [dt.date(2020, 1, 1), dt.date(1970, 1, 1), dt.date(1900, 1, 1), None],
                     epoch_millis, "date")
    assert got == [1577836800000, 0, -2208988800000, None]


@pytest.mark.parametrize("name, expected", [
    ("HIV/AIDS", "hiv_aids"), ("Joint & Tissue Disease", "joint___tissue_disease"),
    ("Fluid + Salt Disorders", "fluid___salt_disorders"), ("Diabetes (plain)", "diabetes__plain_"),
    ("Elixhauser-AHRQ", "elixhauser_ahrq"), ("Ärger", "_rger"),
])
def test_slug(name, expected):
    assert slug(name) == expected


def test_sql_literals(spark):
    values = [None, True, 7, 2**40, 0.5, float("nan"), "it's \\ ok"]
    row = spark.range(1).selectExpr(*["%s AS c%d" % (literal(v), i) for i, v in enumerate(values)]).first()
    assert row[0] is None and row[1] is True and row[2] == 7 and row[3] == 2**40
    assert row[4] == 0.5 and row[5] != row[5] and row[6] == "it's \\ ok"
