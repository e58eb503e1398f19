"""Event-table jobs: typed streams, keyed counts, extracts, text typing and input profiling."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.normalize import (
    date_text_valid,
    epoch_millis,
    integer_text_valid,
    is_blank,
    parse_date_text,
    parse_integer_text,
)
from cohortlens.operators.anchors import attach_anchors, hot_persons
from cohortlens.operators.events import event_stream, parsed_observations, quarantined_observations
from cohortlens.operators.lags import dates_by_person
from cohortlens.operators.ranges import count_in_ranges
from cohortlens.plans.common import anchors_of, open_tables
from cohortlens.session import run_folder
from cohortlens.sources.tables import load_dataset, require_columns
from cohortlens.spec import DEFAULT_WINDOWS, OMOP_TABLES, default_spec

PERSON = "person_id"


def dated_condition_events(spark: SparkSession, root: str) -> DataFrame:
    """Condition rows with a date as (person_id, event_date, concept_id, type_concept_id)."""
    c = open_tables(spark, root, "condition_occurrence")["condition_occurrence"]
    s = event_stream(c, "condition_occurrence", ["condition_concept_id", "condition_type_concept_id"])
    return s.select(PERSON, "event_date", F.col("condition_concept_id").alias("concept_id"),
                    F.col("condition_type_concept_id").alias("type_concept_id"))


def count_in_range(events: DataFrame, date_col: str, lo: str, hi: str, out: str) -> DataFrame:
    """Rows per person with lo < date < hi (both ends open, one range for everyone)."""
    d = F.col(date_col)
    return (events.where((d > F.lit(lo).cast("date")) & (d < F.lit(hi).cast("date")))
            .groupBy(PERSON).agg(F.count(F.lit(1)).alias(out)))


def count_in_fixed_range(spark: SparkSession, root: str, lo: str = "2015-01-01",
                         hi: str = "2020-01-01") -> DataFrame:
    """Conditions per person dated strictly between two fixed dates."""
    c = open_tables(spark, root, "condition_occurrence")["condition_occurrence"]
    return count_in_range(c, "condition_start_date", lo, hi, "condition_count")


def events_in_person_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Conditions recorded while each drug exposure runs, strictly between its first and last day.

    Exposures are ranges of their person, and they overlap freely. Copies of an exposure are one range;
    those without a first or last day are left out."""
    t = open_tables(spark, root, "drug_exposure", "condition_occurrence")
    start, end = "drug_exposure_start_date", "drug_exposure_end_date"
    runs = t["drug_exposure"].select("drug_exposure_id", PERSON, start, end).where(
        F.col(start).isNotNull() & F.col(end).isNotNull()).dropDuplicates(["drug_exposure_id"])
    found = count_in_ranges(runs, event_stream(t["condition_occurrence"], "condition_occurrence"), start, end, "condition_count",
                            hot_persons(t["drug_exposure"].select(PERSON)), sum(rows.count() for rows in t.values()))
    return found.select("drug_exposure_id", PERSON, "condition_count")


def count_by_key(values: DataFrame, key: str, zero_from: int | None = None, zero_to: int | None = None) -> DataFrame:
    """(concept_id, row_count) per non-null key, plus a 0 row for every unused integer key in
    [zero_from, zero_to). The zero rows come from `spark.range` minus the used keys (anti join)."""
    counts = values.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("concept_id")).agg(
        F.count(F.lit(1)).alias("row_count"))
    if zero_from is None:
        return counts
    spark = values.sparkSession
    unused = spark.range(zero_from, zero_to).select(F.col("id").alias("concept_id")).join(
        counts.select("concept_id"), "concept_id", "left_anti")
    return counts.unionByName(unused.select("concept_id", F.lit(0).cast("bigint").alias("row_count")))


def count_by_concept(spark: SparkSession, root: str, zero_from: int = 7100000, max_id: int = 7104000) -> DataFrame:
    """Frequency of each condition concept, with zero rows for unused codes below `max_id`."""
    c = open_tables(spark, root, "condition_occurrence")["condition_occurrence"]
    return count_by_key(c, "condition_concept_id", zero_from, max_id)


def visit_dates_by_person(spark: SparkSession, root: str) -> DataFrame:
    """Each person's visit dates as an ascending list, repeats kept."""
    v = open_tables(spark, root, "visit_occurrence")["visit_occurrence"]
    s = event_stream(v, "visit_occurrence", keep_undated=True)
    return dates_by_person(s)


def condition_events_in_window(spark: SparkSession, root: str, windows=DEFAULT_WINDOWS) -> DataFrame:
    """Each dated condition row of an anchored person once per window holding its day offset."""
    t = open_tables(spark, root, "visit_occurrence", "condition_occurrence")
    s = event_stream(t["condition_occurrence"], "condition_occurrence", ["condition_concept_id"])
    anchored = attach_anchors(s, anchors_of(t))
    spec = F.array(*[F.struct(F.lit(w.label).alias("l"), F.lit(w.after).alias("a"),
                              F.lit(w.through).alias("b")) for w in windows])
    off = F.col("day_offset")
    hits = F.filter(spec, lambda x: (off > x["a"]) & (off <= x["b"]))
    return anchored.select(
        PERSON, F.col("_order").alias("condition_occurrence_id"), "condition_concept_id",
        F.explode(hits).alias("w"), "day_offset",
    ).select(PERSON, "condition_occurrence_id", "condition_concept_id",
             F.col("w.l").alias("time_window"), F.col("day_offset").cast("int").alias("day_offset"))


def distinct_condition_rows(spark: SparkSession, root: str) -> DataFrame:
    """The condition table without exact duplicate rows."""
    return distinct_rows(open_tables(spark, root, "condition_occurrence")["condition_occurrence"]).drop("copies")


def sorted_extract(events: DataFrame, date_col: str, columns) -> DataFrame:
    """(event_ms, *columns) with the date as epoch milliseconds; undated rows kept (null)."""
    return events.select(epoch_millis(date_col).alias("event_ms"), *columns)


def write_sorted(df: DataFrame, path: str) -> None:
    """Write in event_ms order (nulls first). Ties are ordered by the other columns, then by the
    row's position in its input split (stable when a task is retried), so the range partitioner
    can split a hot date, and even a large group of identical rows, over several tasks."""
    keyed = df.withColumn("_pos", F.monotonically_increasing_id())
    keyed.orderBy(F.col("event_ms").asc_nulls_first(), *df.columns[1:], "_pos").drop("_pos") \
        .write.mode("errorifexists").parquet(path)


def sorted_event_extract(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write a date-ordered narrow extract of condition events and return what was written."""
    c = open_tables(spark, root, "condition_occurrence")["condition_occurrence"]
    df = sorted_extract(c, "condition_start_date",
                        [PERSON, "condition_concept_id", "condition_type_concept_id"])
    out = out or run_folder(spark, "sorted_event_extract") + "/sorted-condition_occurrence"
    write_sorted(df, out)
    return spark.read.parquet(out)


def normalize_integers(spark: SparkSession, root: str) -> DataFrame:
    """Observation concept text typed as BIGINT, with a validity flag."""
    o = open_tables(spark, root, "observation")["observation"]
    c = "observation_concept_id"
    return o.select("observation_id", F.col(c).alias("raw"), parse_integer_text(c).alias("parsed_value"),
                    integer_text_valid(c).alias("valid"))


def normalize_dates(spark: SparkSession, root: str) -> DataFrame:
    """Observation date text typed as DATE (impossible days roll over), with a validity flag."""
    o = open_tables(spark, root, "observation")["observation"]
    c = "observation_date"
    return o.select("observation_id", F.col(c).alias("raw"), parse_date_text(c).alias("parsed_date"),
                    date_text_valid(c).alias("valid"))


def observation_rows_parsed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed observation rows; unreadable rows are written to a quarantine table with reasons."""
    o = open_tables(spark, root, "observation")["observation"]
    out = out or run_folder(spark, "observation_rows_parsed")
    quarantined_observations(o).write.mode("errorifexists").parquet(out + "/quarantine")
    parsed_observations(o).write.mode("errorifexists").parquet(out + "/observation")
    return spark.read.parquet(out + "/observation")


EVENT_SOURCES = (
    ("visit_occurrence", "visits"), ("condition_occurrence", "conditions"), ("drug_exposure", "drugs"),
    ("measurement", "measurements"), ("observation", "observations"),
    ("procedure_occurrence", "procedures"),
)


def person_event_totals(spark: SparkSession, root: str) -> DataFrame:
    """Rows per person in each event table and in total, to spot test patients and skew.

    One union of the person columns and one grouped count: partial aggregation folds a hot
    person's rows map-side.
    """
    t = open_tables(spark, root, *[n for n, _ in EVENT_SOURCES])
    union = None
    for i, (name, _) in enumerate(EVENT_SOURCES):
        part = t[name].select(PERSON, F.lit(i).alias("src"))
        union = part if union is None else union.unionByName(part)
    aggs = [F.count_if(F.col("src") == i).alias(label) for i, (_, label) in enumerate(EVENT_SOURCES)]
    agg = union.groupBy(PERSON).agg(*aggs, F.count(F.lit(1)).alias("total"))
    return agg.select(PERSON, *[label for _, label in EVENT_SOURCES], "total")


# Main concept column of each table as profiled before the feature job.
PROFILE_CONCEPTS = {
    "visit_occurrence": "visit_concept_id",
    "condition_occurrence": "condition_concept_id",
    "drug_exposure": "drug_concept_id",
    "measurement": "measurement_concept_id",
    "procedure_occurrence": "procedure_concept_id",
    "observation_period": "period_type_concept_id",
    "death": "cause_concept_id",
    "observation": "observation_concept_id",
}
PROFILE_TABLES = ("visit_occurrence", "condition_occurrence", "drug_exposure", "measurement",
                  "observation", "procedure_occurrence", "observation_period", "death")


def distinct_rows(df: DataFrame, count: str = "copies") -> DataFrame:
    """Each distinct row once, with the number of its copies."""
    return df.groupBy(*df.columns).agg(F.count("*").alias(count))


PROFILE_METRICS = ("rows_total", "undated_rows", "no_concept_rows", "duplicate_rows", "unknown_person_rows")


def profile_table(df: DataFrame, name: str, persons: DataFrame) -> DataFrame:
    """One row with the table's name and its metrics.

    The table is read once and grouped by whole rows. The groups are summed per person before they
    meet `persons` (distinct person_id), so a hot person is a single row there.
    """
    date_col, concept = OMOP_TABLES[name].date_column, PROFILE_CONCEPTS[name]
    if name == "observation":
        # A number too big for an id is still a number, so validity decides and not the parsed value.
        undated = is_blank(date_col) | ~date_text_valid(date_col)
        no_concept = is_blank(concept) | ~integer_text_valid(concept)
    else:
        undated, no_concept = F.col(date_col).isNull(), F.col(concept).isNull()
    none, copies = F.lit(0).cast("bigint"), F.col("copies")
    per_person = distinct_rows(df).groupBy(PERSON).agg(
        F.sum(copies).alias("rows_total"), F.sum(F.when(undated, copies).otherwise(none)).alias("undated_rows"),
        F.sum(F.when(no_concept, copies).otherwise(none)).alias("no_concept_rows"),
        F.sum(copies - 1).alias("duplicate_rows"))
    known = persons.select(PERSON, F.lit(True).alias("known"))
    unknown = F.when(F.col("known").isNull(), F.col("rows_total")).otherwise(none)
    return per_person.join(known, PERSON, "left").withColumn("unknown_person_rows", unknown).agg(*[
        F.coalesce(F.sum(m), none).alias(m) for m in PROFILE_METRICS]).select(F.lit(name).alias("table_name"), "*")


def validate_event_tables(spark: SparkSession, root: str, spec=None) -> DataFrame:
    """Check the folder (person and visits required, death optional, spec columns present) and
    profile each table's dirty rows: undated, without concept, duplicated, unknown person."""
    spec = spec or default_spec()
    t = load_dataset(spark, root, PROFILE_TABLES)
    for ts in spec.tables:
        d = OMOP_TABLES[ts.table]
        require_columns(t[ts.table], ts.table, [d.person_column, d.date_column] + list(ts.columns))
    persons = t["person"].select(PERSON).distinct()
    return reduce(DataFrame.unionByName, [
        profile_table(t[name], name, persons) for name in PROFILE_TABLES if t.get(name) is not None])
