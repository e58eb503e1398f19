"""Command line for the two jobs, for `python -m cohortlens` or spark-submit of this file.

  features <tables> <out> [--with-time-lags] [--input-format csv] [--output-format csv]
           [--delimiter ;] [--line-end crlf] [--weights <file>]
      Compute the feature matrix of a folder of tables into <out>/features.<format>, with the
      learned weights in <out>/score-weights (or score with the given weights file instead).

  standardize <out> <matrix> [<matrix> ...] [--columns a,b,... | --stats <file>] [--format csv]
      Fit pooled stats over all matrices (or read them from a stats file), save them as
      <out>/features-std.stats and write a z-scored copy of each matrix. Without named columns, those
      that the feature job saved with the first matrix are scaled.

The session is whatever `SparkSession.builder.getOrCreate()` returns (the cluster's own under
spark-submit), with the library's recommended settings filled in where unset.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from cohortlens.session import RECOMMENDED_CONF

LINE_ENDS = {"lf": "\n", "crlf": "\r\n", "cr": "\r"}


def session() -> SparkSession:
    spark = SparkSession.builder.appName("cohortlens").getOrCreate()
    for k, v in RECOMMENDED_CONF.items():
        if spark.conf.get(k, None) is None and not k.startswith("spark.ui"):
            spark.conf.set(k, v)
    return spark


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="cohortlens", description="Person-level feature matrices on Spark.")
    sub = p.add_subparsers(dest="mode", required=True)
    f = sub.add_parser("features", help="compute the feature matrix of a folder of tables")
    f.add_argument("tables")
    f.add_argument("out")
    f.add_argument("--with-time-lags", action="store_true")
    f.add_argument("--input-format", choices=("parquet", "csv"), default="parquet")
    f.add_argument("--delimiter", default=",", help="between the cells of CSV input")
    f.add_argument("--line-end", choices=tuple(LINE_ENDS), help="of CSV input; needed if cells hold line breaks")
    f.add_argument("--output-format", choices=("parquet", "csv"), default="parquet")
    f.add_argument("--weights", help="learned-weights file to score with instead of fitting")
    s = sub.add_parser("standardize", help="z-score feature matrices with pooled statistics")
    s.add_argument("out")
    s.add_argument("matrices", nargs="+")
    g = s.add_mutually_exclusive_group()
    g.add_argument("--columns", help="comma-separated columns to fit and scale")
    g.add_argument("--stats", help="saved stats file; it alone decides which columns are scaled")
    s.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    return p


def run_features(spark: SparkSession, args) -> None:
    from cohortlens.operators.scores import load_scores
    from cohortlens.plans.jobs import run_feature_job
    from cohortlens.sources.records import TextLayout
    from cohortlens.sources.sidefiles import read_weights
    from cohortlens.sources.tables import read_table
    from cohortlens.spec import default_spec

    spec = default_spec(with_time_lags=args.with_time_lags)
    fmt = TextLayout(args.delimiter, LINE_ENDS.get(args.line_end)) if args.input_format == "csv" else "parquet"
    weights = None
    if args.weights:
        score_term = read_table(spark, args.tables, "score_term", fmt)
        weights = read_weights(spark, args.weights, load_scores(score_term), spec.windows)
    run_feature_job(spark, args.tables, args.out, spec, fmt, args.output_format, weights)


def run_standardize(spark: SparkSession, args) -> None:
    from cohortlens.operators.scaling import standardize, stats_dict
    from cohortlens.plans.jobs import read_matrix, run_standardize_job, saved_scaled_columns, write_matrix
    from cohortlens.sources.sidefiles import read_stats, write_stats

    frames = [read_matrix(spark, m, args.format) for m in args.matrices]
    if not args.stats:
        columns = [c.strip() for c in (args.columns or "").split(",") if c.strip()]
        columns = columns or saved_scaled_columns(spark, args.matrices[0])
        run_standardize_job(spark, frames, columns, args.out, args.format)
        return
    saved = read_stats(spark, args.stats)
    write_stats(saved, args.out + "/features-std.stats")
    stats = stats_dict(saved)
    for i, df in enumerate(frames):
        write_matrix(standardize(df, stats), "%s/features-%d-std.%s" % (args.out, i, args.format), args.format)


def main(argv=None) -> int:
    args = parser().parse_args(argv)
    spark = session()
    if args.mode == "features":
        run_features(spark, args)
    else:
        run_standardize(spark, args)
    return 0


if __name__ == "__main__":
    sys.exit(main())
