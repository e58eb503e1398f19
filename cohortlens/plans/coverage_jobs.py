"""How much of each event table the concept sets match."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.events import event_stream
from cohortlens.plans.common import open_tables
from cohortlens.session import run_folder
from cohortlens.sources.sidefiles import read_concept_set_lists
from cohortlens.spec import OMOP_TABLES

COVERED_TABLES = ("visit_occurrence", "condition_occurrence", "drug_exposure", "measurement", "observation",
                  "procedure_occurrence")


def concept_set_coverage(spark: SparkSession, root: str, list_file: str) -> DataFrame:
    """Per category of a list file and event table: ids in the set, ids in use, matching rows and
    their persons. A category that matches nothing in any table raises a warning, as its flags can
    never be set."""
    tables = open_tables(spark, root, *COVERED_TABLES)
    pairs = read_concept_set_lists(spark, list_file)
    used = None
    for name in COVERED_TABLES:
        concept = OMOP_TABLES[name].concept_column
        part = event_stream(tables[name], name, [concept]).select(
            F.lit(name).alias("table_name"), F.col(concept).cast("bigint").alias("concept_id"), "person_id")
        used = part if used is None else used.unionByName(part)
    # Rows are counted per concept and person before they meet the sets.
    counts = used.where(F.col("concept_id").isNotNull()).groupBy("table_name", "concept_id", "person_id").agg(
        F.count(F.lit(1)).alias("n"))
    found = counts.join(pairs, "concept_id").groupBy("category", "table_name").agg(
        F.count_distinct("concept_id").alias("used_ids"), F.sum("n").alias("matching_rows"),
        F.count_distinct("person_id").alias("persons"))
    sets = pairs.groupBy("category").agg(F.count(F.lit(1)).alias("set_ids")).select(
        "category", F.explode(F.array(*[F.lit(n) for n in COVERED_TABLES])).alias("table_name"), "set_ids")
    report = sets.join(found, ["category", "table_name"], "left").fillna(0)
    out = run_folder(spark, "concept_set_coverage")
    report.write.parquet(out)
    report = spark.read.parquet(out)
    for r in report.groupBy("category").agg(F.sum("matching_rows").alias("n")).where("n = 0").collect():
        warnings.warn("category %r matches no row in any event table" % r["category"])
    return report
