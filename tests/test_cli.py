"""The command line runs both jobs end to end on a folder of tables."""

from __future__ import annotations

import os


from cohortlens.__main__ import main


def test_features_then_standardize(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    out = scratch + "/features"
    assert main(["features", root, out]) == 0
    m = spark.read.parquet(out + "/features.parquet")
    assert m.count() == spark.read.parquet(root + "/person.parquet").count()
    assert len(m.columns) == 175
    lines = spark.read.text(out + "/score-weights").count()
    assert lines > 0
    again = scratch + "/scored"
    assert main(["features", root, again, "--weights", out + "/score-weights"]) == 0
    learned = [c for c in m.columns if c.startswith("comorbidity_learned")]
    a = sorted(tuple(r) for r in m.select("person_id", *learned).collect())
    b = sorted(tuple(r) for r in spark.read.parquet(again + "/features.parquet").select("person_id", *learned).collect())
    assert learned and a == b
    std = scratch + "/std"
    assert main(["standardize", std, out + "/features.parquet", "--columns", "age_at_last_visit,visit_end_date"]) == 0
    z = spark.read.parquet(std + "/features-0-std.parquet")
    stats = {r[0] for r in spark.read.text(std + "/features-std.stats").collect()}
    assert len(stats) == 2 and z.count() == m.count()
    reused = scratch + "/std2"
    assert main(["standardize", reused, out + "/features.parquet", "--stats", std + "/features-std.stats"]) == 0
    z2 = spark.read.parquet(reused + "/features-0-std.parquet")
    assert sorted(z2.select("person_id", "age_at_last_visit").collect()) == \
        sorted(z.select("person_id", "age_at_last_visit").collect())
    whole = scratch + "/std3"
    assert main(["standardize", whole, out + "/features.parquet"]) == 0
    z3 = spark.read.parquet(whole + "/features-0-std.parquet")
    scaled = [c for c, kind in z3.dtypes if spark.read.text(whole + "/features-std.stats").where(
        "split(value, ',')[0] = '%s'" % c).count()]
    assert len(scaled) == 70 and "gender" not in scaled and "visit_occurrence_count_past" in scaled
