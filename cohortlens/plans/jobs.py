"""The two end-to-end jobs: the feature matrix (with or without time lags) and its standardization.

`run_feature_job` writes the matrix plus the learned weights file; `run_standardize_job` fits
pooled stats over one or more matrices, saves them and writes a z-scored copy of each input.
Matrices are written as Parquet by default (typed and columnar, so reading one back needs no
schema inference); headered CSV with empty null cells is the other choice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators.anchors import SkewPolicy
from cohortlens.operators.scaling import pooled_stats, standardize, stats_dict
from cohortlens.plans.feature_matrix import FeatureResult, feature_matrix_from_folder
from cohortlens.session import run_folder
from cohortlens.sources.sidefiles import read_stats, write_stats, write_weights
from cohortlens.spec import FeatureSpec, default_spec

FORMATS = ("parquet", "csv")


def write_matrix(df: DataFrame, path: str, output_format: str = "parquet") -> None:
    """Parquet, or headered CSV where a null cell is empty."""
    if output_format not in FORMATS:
        raise ValueError("unknown output format %r" % output_format)
    w = df.write.mode("errorifexists")
    if output_format == "csv":
        w.option("header", True).option("escape", '"').csv(path)
    else:
        w.parquet(path)


def read_matrix(spark: SparkSession, path: str, output_format: str = "csv", schema=None) -> DataFrame:
    """A written matrix; CSV cells are typed by the schema, or by inference without one."""
    if output_format == "parquet":
        return spark.read.parquet(path)
    reader = spark.read.option("header", True).option("escape", '"')
    return (reader.schema(schema) if schema else reader.option("inferSchema", True)).csv(path)


def scaled_columns_path(matrix: str) -> str:
    return matrix.rstrip("/") + ".scaled-columns"


def saved_scaled_columns(spark: SparkSession, matrix: str) -> list:
    """The columns that standardization scales in a matrix written by the feature job."""
    return [r["value"] for r in spark.read.text(scaled_columns_path(matrix)).collect()]


def run_feature_job(spark: SparkSession, root: str, out: str, spec: FeatureSpec | None = None,
                    fmt: str = "parquet", output_format: str = "parquet",
                    weights: DataFrame | None = None) -> FeatureResult:
    """Compute the matrix of `root`, write it to `<out>/features.<format>` and the learned weights
    used (fitted, or the given `weights`) to `<out>/score-weights`. The names of the columns that
    standardization scales are saved beside the matrix. The result's matrix is the written one, read back."""
    res = feature_matrix_from_folder(spark, root, spec, fmt, weights=weights, materialize=True)
    path = "%s/features.%s" % (out, output_format)
    write_matrix(res.matrix, path, output_format)
    if res.weights is not None:
        write_weights(res.weights, out + "/score-weights")
    spark.createDataFrame([(c,) for c in res.scaled_columns], "value string").coalesce(1).write.text(
        scaled_columns_path(path))
    res.matrix = read_matrix(spark, path, output_format, res.matrix.schema)
    res.path = path
    return res


def run_standardize_job(spark: SparkSession, inputs: list, columns, out: str,
                        output_format: str = "parquet") -> list:
    """Fit pooled stats of `columns` over the `inputs` (DataFrames), save them to
    `<out>/features-std.stats` and write each input z-scored to `<out>/features-<i>-std.<format>`."""
    stats_df = pooled_stats(inputs, columns)
    write_stats(stats_df, out + "/features-std.stats")
    # The saved file is what gets applied: a later import of it reproduces these outputs.
    stats = stats_dict(read_stats(spark, out + "/features-std.stats"))
    outs = []
    for i, df in enumerate(inputs):
        path = "%s/features-%d-std.%s" % (out, i, output_format)
        write_matrix(standardize(df, stats), path, output_format)
        outs.append(path)
    return outs


def feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    """The whole default job, written out; returns the written matrix."""
    out = run_folder(spark, "feature_matrix")
    return run_feature_job(spark, root, out).matrix


def feature_matrix_with_time_lags(spark: SparkSession, root: str) -> DataFrame:
    """The default job with time-lag stats and trend codes closing each table block."""
    out = run_folder(spark, "feature_matrix_with_time_lags")
    return run_feature_job(spark, root, out, default_spec(with_time_lags=True)).matrix


def standardize_feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Build the default matrix, fit pooled stats over its scaled columns, save them, and
    write and return the standardized copy."""
    out = run_folder(spark, "standardize_feature_matrix")
    res = run_feature_job(spark, root, out)
    paths = run_standardize_job(spark, [res.matrix], saved_scaled_columns(spark, res.path), out)
    return read_matrix(spark, paths[0], "parquet")


def default_layouts(spark: SparkSession, root: str) -> list:
    """[(with_time_lags, result)] of the default job, planned but not run."""
    return [(lags, feature_matrix_from_folder(spark, root, default_spec(with_time_lags=lags),
                                              policy=SkewPolicy(enabled=False))) for lags in (False, True)]


def feature_matrix_columns(spark: SparkSession, root: str) -> DataFrame:
    """Order, name and type of every column of the default matrix, without and with time lags."""
    rows = [(lags, i, name, kind) for lags, res in default_layouts(spark, root)
            for i, (name, kind) in enumerate(res.matrix.dtypes, 1)]
    return spark.createDataFrame(rows, "with_time_lags boolean, position int, column_name string, column_type string")


def standardized_columns(spark: SparkSession, root: str) -> DataFrame:
    """The columns that standardization scales in the default matrix when none are named."""
    rows = [(lags, name) for lags, res in default_layouts(spark, root) for name in res.scaled_columns]
    return spark.createDataFrame(rows, "with_time_lags boolean, column_name string")
