"""Scaling jobs: pooled statistics, z-scores, shift/scale and applying stats to many files.

The scaled matrix here is the compact one: age at the anchor plus the six visit window features.
The whole feature matrix is standardized by `plans.jobs.standardize_feature_matrix`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.cohort import mortality_cohort
from cohortlens.operators.scaling import merged_stats, pooled_stats, shift_scale as shift_scale_op, standardize, stats_dict
from cohortlens.plans.common import anchors_of, open_tables
from cohortlens.plans.feature_jobs import VISIT_FEATURES, visit_features_on
from cohortlens.session import run_folder
from cohortlens.sources.sidefiles import read_counted_stats, read_stats, write_counted_stats, write_stats

PERSON = "person_id"
SCALED = ("age_at_last_visit",) + VISIT_FEATURES


def visit_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Person rows with age at the anchor and the six visit window features."""
    return visit_matrix_of(open_tables(spark, root, "person", "visit_occurrence"))


def visit_matrix_of(tables: dict) -> DataFrame:
    """The visit matrix of opened tables, person and visit_occurrence."""
    anchors = anchors_of(tables)
    age = mortality_cohort(tables["person"], anchors, None).select(PERSON, "age_at_last_visit")
    return age.join(visit_features_on(tables, anchors), PERSON).select(PERSON, *SCALED)


def stored_visit_matrix(spark: SparkSession, root: str) -> DataFrame:
    """The visit matrix, computed once and read back, as fitting and scaling both need it."""
    path = run_folder(spark, "visit_matrix")
    visit_matrix(spark, root).write.parquet(path)
    return spark.read.parquet(path)


def _as_double(df: DataFrame, columns) -> DataFrame:
    return df.select(*[F.col(c).cast("double").alias(c) if c in columns else F.col(c) for c in df.columns])


def pooled_column_stats(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Mean, population std and count of each scaled column; also writes the stats file."""
    stats = pooled_stats([stored_visit_matrix(spark, root)], SCALED)
    out = out or run_folder(spark, "pooled_column_stats") + "/visit-features-std.stats"
    write_stats(stats, out)
    return stats


def scaling_stats_update(spark: SparkSession, root: str) -> DataFrame:
    """Saved stats of the first site, extended by the second site's matrix and saved again.

    The first site's rows are read once, to fit its stats; the update works from the saved file alone.
    """
    out = run_folder(spark, "scaling_stats_update")
    write_counted_stats(pooled_stats([visit_matrix(spark, root)], SCALED), out + "/first-site.stats")
    second = open_tables(spark, root, "transfer_person", "transfer_visit")
    new = visit_matrix_of({"person": second["transfer_person"], "visit_occurrence": second["transfer_visit"]})
    extend_stats(spark, out + "/first-site.stats", new, out + "/both-sites.stats")
    return read_counted_stats(spark, out + "/both-sites.stats")


def extend_stats(spark: SparkSession, saved: str, matrix: DataFrame, out: str) -> None:
    """Add a matrix to the saved stats of earlier ones and write the result to `out`."""
    before = read_counted_stats(spark, saved)
    columns = [r["column_name"] for r in before.select("column_name").collect()]
    write_counted_stats(merged_stats(before, pooled_stats([matrix], columns)), out)


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").option("header", True).option("escape", '"').csv(path)


def standardize_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Z-score the scaled columns with pooled stats, rounded to 4 places, and write the
    standardized copy with its header next to the input matrix."""
    m = stored_visit_matrix(spark, root)
    stats = stats_dict(pooled_stats([m], SCALED))
    z = _as_double(standardize(m, stats), SCALED)
    out = out or run_folder(spark, "standardize_features")
    write_csv(m, out + "/visit-features.csv")
    write_csv(z, out + "/visit-features-std.csv")
    return z


def shift_scale(spark: SparkSession, root: str) -> DataFrame:
    """(x - mean) / std per scaled column without rounding (0 when std is 0)."""
    m = stored_visit_matrix(spark, root)
    stats = stats_dict(pooled_stats([m], SCALED))
    return _as_double(shift_scale_op(m, stats), SCALED)


def standardize_files(spark: SparkSession, paths, stats: dict, out_dir: str) -> list:
    """Apply one set of stats to each headered CSV input, writing `<stem>-std.csv` below
    `out_dir`; returns the output paths."""
    outs = []
    for p in paths:
        stem = p.rstrip("/").rsplit("/", 1)[-1]
        stem = stem[:-4] if stem.endswith(".csv") else stem
        df = spark.read.option("header", True).option("escape", '"').option("inferSchema", False).csv(p)
        typed = _as_double(df, set(stats))
        target = "%s/%s-std.csv" % (out_dir.rstrip("/"), stem)
        write_csv(standardize(typed, stats), target)
        outs.append(target)
    return outs


def fit_files(spark: SparkSession, paths, columns) -> DataFrame:
    """Pooled stats over several headered CSV inputs together."""
    frames = [spark.read.option("header", True).option("escape", '"').csv(p) for p in paths]
    return pooled_stats(frames, columns)


def import_scaling_stats(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Standardize with a saved stats file instead of fitting; only its columns are scaled.
    Without `path`, the stats are fitted and saved first."""
    m = stored_visit_matrix(spark, root)
    if path is None:
        path = run_folder(spark, "import_scaling_stats") + "/visit-features-std.stats"
        write_stats(pooled_stats([m], SCALED), path)
    stats = stats_dict(read_stats(spark, path))
    return _as_double(standardize(m, stats), SCALED)
