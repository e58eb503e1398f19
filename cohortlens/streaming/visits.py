"""Structured Streaming jobs that keep anchors and visit features current as visits arrive.

Both streams are grouped aggregates whose state Spark keeps: the latest visit date of each person, and
the number of visits of each person, day and kind. Each micro-batch appends the groups that changed to
a plain Parquet folder, so that folder holds older values of a group beside its newest one. Since
both values only grow, the largest is the current one, and reading takes just that.

This makes the folder safe against repetition. A batch that runs again, or a new checkpoint that
starts over on a kept folder, appends values already there or smaller ones, which changes nothing.
Visits are never counted twice, because counts come from Spark's state and not from the folder.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlens import measures
from cohortlens.operators.anchors import last_visit_anchor
from cohortlens.operators.features import attach_to_persons, block_columns, compute_table_block
from cohortlens.spec import DEFAULT_WINDOWS, EventTable, TableSpec

PERSON = "person_id"
DAY_KEYS = (PERSON, "visit_start_date", "visit_concept_id")

# Visits counted per person, day and kind, measured as if each were a row of its own.
DAILY_VISITS = TableSpec(
    "visit_occurrence",
    (measures.own("count", lambda inside: F.sum(F.when(inside, F.col("visits"))), ("visits",), default=0),
     measures.distinct("visit_concept_id"), measures.days_since_first()),
    EventTable("visit_occurrence", "visit_start_date"))


def visit_stream(spark: SparkSession, source: str, schema: StructType, files_per_batch: int = 1) -> DataFrame:
    """The visit files below `source` that have a date, as a stream."""
    files = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    return files.parquet(source).where(F.col("visit_start_date").isNotNull())


def append_changes(groups: DataFrame, store: str, checkpoint: str) -> None:
    """Process all that is available and append each batch's changed groups to `store`."""

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(store)

    groups.writeStream.outputMode("update").foreachBatch(append).option("checkpointLocation", checkpoint).trigger(
        availableNow=True).start().awaitTermination()


def stored(spark: SparkSession, store: str, schema: str) -> DataFrame:
    """The appended groups; none before the first batch."""
    try:
        return spark.read.schema(schema).parquet(store)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def stored_anchors(spark: SparkSession, store: str) -> DataFrame:
    """(person_id, anchor_date) as of the last batch."""
    return stored(spark, store, "person_id bigint, anchor_date date").groupBy(PERSON).agg(
        F.max("anchor_date").alias("anchor_date"))


def run_anchor_stream(spark: SparkSession, source: str, schema: StructType, store: str, checkpoint: str,
                      files_per_batch: int = 1) -> DataFrame:
    """Take in all visit files that are new below `source` and return the anchors."""
    visits = visit_stream(spark, source, schema, files_per_batch)
    append_changes(last_visit_anchor(visits), store, checkpoint)
    return stored_anchors(spark, store)


def stored_visit_features(spark: SparkSession, store: str, persons: DataFrame, windows=DEFAULT_WINDOWS) -> DataFrame:
    """The visit features of every person row as of the last batch, around the anchors as of then."""
    daily = stored(spark, store, "person_id bigint, visit_start_date date, visit_concept_id bigint, visits bigint")
    tables = {"visit_occurrence": daily.groupBy(*DAY_KEYS).agg(F.max("visits").alias("visits"))}
    block = compute_table_block(tables, last_visit_anchor(daily), DAILY_VISITS, windows)
    return attach_to_persons(persons.select(PERSON), block, block_columns(DAILY_VISITS, windows))


def run_visit_feature_stream(spark: SparkSession, source: str, schema: StructType, persons: DataFrame,
                             store: str, checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Take in all visit files that are new below `source` and return the features of every person row."""
    visits = visit_stream(spark, source, schema, files_per_batch)
    append_changes(visits.groupBy(*DAY_KEYS).agg(F.count("*").alias("visits")), store, checkpoint)
    return stored_visit_features(spark, store, persons)
