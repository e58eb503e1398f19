"""Streaming anchors and visit features: equal to the batch result after restarts and repetitions."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cohortlens import measures
from cohortlens.operators.anchors import last_visit_anchor
from cohortlens.operators.features import attach_to_persons, block_columns, compute_table_block
from cohortlens.spec import DEFAULT_WINDOWS, TableSpec
from cohortlens.streaming.visits import run_anchor_stream, run_visit_feature_stream, stored_anchors, stored_visit_features

SPEC = TableSpec("visit_occurrence", (measures.rows(), measures.distinct("visit_concept_id"), measures.days_since_first()))


@pytest.fixture(scope="module")
def visits(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "sf0.001", "visit_occurrence.parquet"))


@pytest.fixture(scope="module")
def persons(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "sf0.001", "person.parquet"))


def write_files(df, path, parts, seed):
    """Visit rows in random order over `parts` files, so anchors move between batches."""
    df.repartition(parts, F.rand(seed=seed)).write.mode("append").parquet(path)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def batch_features(visits, persons):
    block = compute_table_block({"visit_occurrence": visits}, last_visit_anchor(visits), SPEC, DEFAULT_WINDOWS)
    return rows(attach_to_persons(persons.select("person_id"), block, block_columns(SPEC, DEFAULT_WINDOWS)))


def test_anchors_after_a_restart_and_a_new_checkpoint(spark, visits, scratch):
    src, store = scratch + "/src", scratch + "/store"
    first, second = visits.randomSplit([0.5, 0.5], seed=11)
    assert stored_anchors(spark, store).count() == 0
    write_files(first, src, 3, 1)
    assert rows(run_anchor_stream(spark, src, visits.schema, store, scratch + "/a")) == rows(last_visit_anchor(first))
    write_files(second, src, 3, 2)
    expected = rows(last_visit_anchor(visits))
    assert rows(run_anchor_stream(spark, src, visits.schema, store, scratch + "/a")) == expected
    # A new checkpoint takes in every file again, onto the kept store.
    assert rows(run_anchor_stream(spark, src, visits.schema, store, scratch + "/b", 4)) == expected


def test_features_after_a_restart_and_a_new_checkpoint(spark, visits, persons, scratch):
    src, store = scratch + "/src", scratch + "/store"
    first, second = visits.randomSplit([0.5, 0.5], seed=9)
    write_files(first, src, 2, 3)
    got = run_visit_feature_stream(spark, src, visits.schema, persons, store, scratch + "/a")
    assert rows(got) == batch_features(first, persons)
    write_files(second, src, 2, 4)
    expected = batch_features(visits, persons)
    assert rows(run_visit_feature_stream(spark, src, visits.schema, persons, store, scratch + "/a")) == expected
    assert rows(run_visit_feature_stream(spark, src, visits.schema, persons, store, scratch + "/b", 3)) == expected
    # A batch whose rows were appended a second time.
    again = spark.read.parquet(store).limit(100).collect()
    spark.createDataFrame(again, spark.read.parquet(store).schema).write.mode("append").parquet(store)
    assert rows(stored_visit_features(spark, store, persons)) == expected
