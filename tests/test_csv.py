"""Headered CSV tables typed by name give the same matrix as typed tables."""

from __future__ import annotations

import pytest
from golden import golden_spec, golden_tables
from pyspark.sql import functions as F

from cohortlens.plans.feature_matrix import build_features
from cohortlens.sources.csv import features_from_csv_folder, read_csv_table


def write_csv(df, path, reverse=False):
    cols = df.columns[::-1] if reverse else df.columns
    df.select(*[F.col(c).cast("string").alias(c) for c in cols]).coalesce(1) \
        .write.option("header", True).csv(path)


def write_lines(path, *lines):
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    return path


def test_quoted_cells_keep_their_columns(spark, scratch):
    path = write_lines(scratch + "/drug.csv", "person_id;sig;refills", '7;"take ""one""; daily, at 8";3', "8;;")
    got = [tuple(r) for r in read_csv_table(spark, path, "drug_exposure", sep=";").collect()]
    assert got == [(7, 'take "one"; daily, at 8', 3), (8, None, None)]


@pytest.mark.parametrize("line", ["n/a,1,2", " ,1,2", "7,1,2,3", "7,1"])
def test_unreadable_rows_stop_the_job(spark, scratch, line):
    path = write_lines(scratch + "/visit.csv", "person_id,visit_occurrence_id,visit_concept_id", "5,1,2", line)
    with pytest.raises(Exception, match="person_id|MALFORMED"):
        read_csv_table(spark, path, "visit_occurrence").collect()


def test_csv_folder_gives_the_same_matrix(spark, scratch):
    t = golden_tables(spark)
    src = scratch + "/in"
    for name, df in t.items():
        # Column order in the files is free: every other table is written reversed.
        write_csv(df, "%s/%s.csv" % (src, name), reverse=name in ("person", "condition_occurrence", "death"))
    res = features_from_csv_folder(spark, src, scratch + "/out", golden_spec(with_time_lags=False))
    want = build_features(spark, t, t["concept_set"], t["score_term"], golden_spec(with_time_lags=False))
    cols = want.matrix.columns
    got_rows = sorted(tuple(r) for r in res.matrix.select(*cols).collect())
    assert got_rows == sorted(tuple(r) for r in want.matrix.collect())
    written = spark.read.option("header", True).csv(scratch + "/out/features.csv")
    assert written.columns == cols and written.count() == 5


def test_csv_text_is_typed_by_name(spark, scratch):
    path = scratch + "/visit_occurrence.csv"
    spark.createDataFrame(
        [(" 2019-02-30", "12.0", "7", ""), ("2020/01/05 10:00", "-3.7", "8", "9202")],
        "visit_start_date string, person_id string, visit_occurrence_id string, visit_concept_id string",
    ).coalesce(1).write.option("header", True).csv(path)
    got = read_csv_table(spark, path, "visit_occurrence").orderBy("visit_occurrence_id").collect()
    assert str(got[0]["visit_start_date"]) == "2019-03-02" and got[0]["person_id"] == 12
    assert got[0]["visit_concept_id"] is None
    assert str(got[1]["visit_start_date"]) == "2020-01-05" and got[1]["person_id"] == -3


def test_stored_tables_are_typed_once(spark, scratch):
    path = write_lines(scratch + "/visit.csv", "person_id,visit_start_date,visit_start_datetime",
                       "007,2019-02-30,2019-03-02 10:00:00", "+8.9,,never")
    got = read_csv_table(spark, path, "visit_occurrence", store=scratch + "/visit.parquet")
    assert all("/visit.parquet/" in f for f in got.inputFiles())  # later uses do not parse the text again
    assert got.dtypes == read_csv_table(spark, path, "visit_occurrence").dtypes
    rows = got.select("person_id", F.col("visit_start_date").cast("string")).orderBy("person_id").collect()
    assert [tuple(r) for r in rows] == [(7, "2019-03-02"), (8, None)]


def test_the_feature_job_reads_stored_tables(spark, scratch, monkeypatch):
    from cohortlens.plans import feature_matrix

    used = {}

    def build(spark, tables, *args, **kwargs):
        used.update({n: t.inputFiles() for n, t in tables.items() if t is not None})
        return build_features(spark, tables, *args, **kwargs)

    monkeypatch.setattr(feature_matrix, "build_features", build)
    for name, df in golden_tables(spark).items():
        write_csv(df, "%s/in/%s.csv" % (scratch, name))
    features_from_csv_folder(spark, scratch + "/in", scratch + "/out", golden_spec(with_time_lags=False))
    assert used and not any(".csv" in f for files in used.values() for f in files)
