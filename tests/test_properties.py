"""Properties of the windowed features on the smallest test tables.

Flags agree with counts, distinct counts never exceed counts, adjacent windows add up, and
neither partitioning nor the salted join for hot persons changes any value.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cohortlens import measures
from cohortlens.operators.anchors import SkewPolicy, last_visit_anchor
from cohortlens.operators.categories import build_catalog
from cohortlens.operators.features import compute_table_block
from cohortlens.sources.tables import load_dataset
from cohortlens.spec import TableSpec, TimeWindow

C = "condition_concept_id"
WINDOWS = (TimeWindow("a", -100000, -360), TimeWindow("b", -360, 180), TimeWindow("ab", -100000, 180))


@pytest.fixture(scope="module")
def ctx(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    t = load_dataset(spark, root, ("condition_occurrence", "drug_exposure"))
    cat = build_catalog(spark, spark.read.parquet(root + "/concept_set.parquet"))
    return t, cat


def spec_for(cat):
    names = sorted(cat.names)[:6]
    return TableSpec("condition_occurrence", (measures.rows(), measures.distinct(C), measures.days_since_first(), measures.last(C))
                     + tuple(measures.any_in(C, n) for n in names) + tuple(measures.rows_in(C, n) for n in names)
                     + tuple(measures.last_in(C, n) for n in names)), names


def block(t, cat, spec, policy=SkewPolicy(), hot=None):
    return compute_table_block(t, last_visit_anchor(t["visit_occurrence"]), spec, WINDOWS, cat, None, policy, hot)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_flags_counts_and_windows_agree(ctx):
    t, cat = ctx
    spec, names = spec_for(cat)
    b = {r["person_id"]: r.asDict() for r in block(t, cat, spec).collect()}
    assert b
    p = "condition_occurrence_"
    for r in b.values():
        for w in ("a", "b", "ab"):
            assert r[p + "%s_distinct_count_%s" % (C, w)] <= r[p + "count_" + w]
            for n in names:
                s = n.lower()
                s = "".join(ch if ch.isascii() and ch.isalnum() else "_" for ch in s)
                exists = r[p + "%s_exists_%s_%s" % (C, s, w)]
                count = r[p + "%s_count_%s_%s" % (C, s, w)]
                assert (exists or 0) == (1 if count > 0 else 0)
        assert r[p + "count_a"] + r[p + "count_b"] == r[p + "count_ab"]
        for n in names:
            s = "".join(ch if ch.isascii() and ch.isalnum() else "_" for ch in n.lower())
            assert (r[p + "%s_count_%s_a" % (C, s)] + r[p + "%s_count_%s_b" % (C, s)]
                    == r[p + "%s_count_%s_ab" % (C, s)])


def test_partitioning_does_not_change_results(ctx):
    t, cat = ctx
    spec, _ = spec_for(cat)
    shuffled = dict(t)
    shuffled["condition_occurrence"] = t["condition_occurrence"].repartition(13, F.rand(seed=3))
    shuffled["visit_occurrence"] = t["visit_occurrence"].repartition(5)
    assert rows(block(t, cat, spec)) == rows(block(shuffled, cat, spec))


def test_salted_join_for_hot_persons_is_exact(ctx):
    t, cat = ctx
    spec, _ = spec_for(cat)
    plain = block(t, cat, spec, SkewPolicy(enabled=False))
    # A threshold this low makes many persons hot, so their rows are spread over several keys.
    salted = block(t, cat, spec, SkewPolicy(share=0.002))
    assert rows(plain) == rows(salted)
    drug = TableSpec("drug_exposure", (measures.rows(), measures.total("quantity"), measures.distinct("drug_concept_id")))
    assert rows(block(t, None, drug, SkewPolicy(enabled=False))) == \
        rows(block(t, None, drug, SkewPolicy(share=0.001)))


def test_rows_of_a_person_with_half_a_table_are_split(spark):
    from pyspark.sql import functions as F

    from cohortlens.operators.anchors import attach_anchors, hot_persons

    events = spark.range(4000).select(
        F.when(F.col("id") % 2 == 0, 1).otherwise(F.col("id")).cast("bigint").alias("person_id"), "id",
        F.lit("2020-01-05").cast("date").alias("event_date"))
    anchors = events.select("person_id", F.lit("2020-01-01").cast("date").alias("anchor_date")).distinct()
    hot = hot_persons(events.select("person_id"), SkewPolicy(share=0.125))
    assert hot == ((1, 5),)  # 2,001 of 4,000 rows, 500 a share
    got = attach_anchors(events, anchors, policy=SkewPolicy(share=0.125))
    assert got.count() == 4000 and got.where("day_offset = 4").select("id").distinct().count() == 4000
