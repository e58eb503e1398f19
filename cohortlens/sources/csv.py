"""Headered CSV tables read as text and typed by column name.

A schema handed to the CSV reader binds by position, so tables are read as strings and then
typed by name: ids, concepts and counts through the tolerant integer parser ("12.0" -> 12),
dates through the rolling date parser ("2019-02-30" -> 2019-03-02), a few measure columns as
doubles. Observation concept and date text stay raw: its own typing step screens them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.normalize import parse_date_text, parse_integer_text
from cohortlens.plans.feature_matrix import FeatureResult
from cohortlens.sources.records import TextLayout, read_quoted_text
from cohortlens.spec import FeatureSpec

# Measure columns read as doubles, per table.
DOUBLE_COLUMNS = {
    "drug_exposure": {"quantity"},
    "measurement": {"value_as_number", "range_low", "range_high"},
    "observation": {"value_as_number"},
}
# Raw-text columns left for a later typing step, per table.
TEXT_COLUMNS = {"observation": {"observation_concept_id", "observation_date"}}
INTEGER_NAMES = {"year_of_birth", "month_of_birth", "day_of_birth", "days_supply", "refills", "quantity",
                 "group_no", "weight"}


def type_column(table: str, name: str):
    c = F.col(name)
    if name in TEXT_COLUMNS.get(table, ()):
        return c.alias(name)
    if name in DOUBLE_COLUMNS.get(table, ()):
        return F.trim(c).try_cast("double").alias(name)
    if name.endswith("_datetime"):
        return F.to_timestamp(F.nullif(F.trim(c), F.lit(""))).alias(name)
    if name.endswith("_date"):
        return parse_date_text(c).alias(name)
    if name == "person_id":
        # Rows without a readable person would vanish at the next join, so they stop the job.
        key = parse_integer_text(c)
        problem = F.concat(F.lit("unreadable person_id in table %s: " % table), F.coalesce(c, F.lit("(empty)")))
        return F.coalesce(key, F.raise_error(problem).cast("bigint")).alias(name)
    if name.endswith("_id") or name in INTEGER_NAMES:
        return parse_integer_text(c).alias(name)
    return F.nullif(c, F.lit("")).alias(name)


def read_csv_table(spark: SparkSession, path: str, table: str, sep: str = ",", line_end: str | None = None,
                   store: str | None = None) -> DataFrame:
    """Read one headered CSV table as text and type its columns by name.

    Quotes inside quoted cells are doubled. A row with another number of cells than the header stops
    the job. Cells may hold line breaks if `line_end` says how rows end. With `store`, a new folder, the
    text is read and typed once and kept there as Parquet, for jobs that use the table many times.
    """
    layout = TextLayout(sep, line_end)
    if line_end is None:
        raw = spark.read.options(header=True, columnPruning=False, **layout.options()).csv(path)
    else:
        raw = read_quoted_text(spark, path, layout)
    if store is None:
        return raw.select(*[type_column(table, c) for c in raw.columns])
    # An unreadable time stops a job only if it uses that column, so times are typed after storing.
    times = {c for c in raw.columns if c.endswith("_datetime")}
    raw.select(*[F.col(c) if c in times else type_column(table, c) for c in raw.columns]).write.parquet(store)
    return spark.read.parquet(store).select(*[type_column(table, c) if c in times else F.col(c) for c in raw.columns])


def features_from_csv_folder(spark: SparkSession, root: str, out: str, spec: FeatureSpec | None = None,
                             layout: TextLayout = TextLayout()) -> FeatureResult:
    """Read `<root>/<table>.csv` tables, compute the feature matrix and write it as headered CSV
    to `<out>/features.csv` (with learned weights in `<out>/score-weights`)."""
    from cohortlens.plans.jobs import run_feature_job

    return run_feature_job(spark, root, out, spec, fmt=layout, output_format="csv")
