"""The date-ordered event extract: written in order across its part files, undated rows kept."""

from __future__ import annotations

import glob
import os

from cohortlens.plans.event_jobs import sorted_event_extract


def test_extract_is_written_in_date_order(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    out = scratch + "/sorted-condition_occurrence"
    df = sorted_event_extract(spark, root, out)
    values = []
    for part in sorted(glob.glob(out + "/part-*.parquet")):
        values += [r[0] for r in spark.read.parquet(part).select("event_ms").collect()]
    n_null = sum(v is None for v in values)
    assert values[:n_null] == [None] * n_null
    dated = values[n_null:]
    assert dated == sorted(dated)
    total = spark.read.parquet(os.path.join(root, "condition_occurrence.parquet")).count()
    assert len(values) == total == df.count()
    assert n_null > 0
