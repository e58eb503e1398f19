"""Every job with a reference SQL statement gives the same rows as that SQL run in DuckDB.

The SQL files sit beside the jobs (`cohortlens/plans/sql/<job>.sql`); each job is found by name
in the job modules. Both run over the same Parquet tables: the smallest size and the small
copy with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import importlib
import os

import pytest

from compare import compare, duck

from cohortlens.plans.reference_sql import reference_sql

JOB_MODULES = ("cohort_jobs", "event_jobs", "feature_jobs", "lag_jobs", "scaling_jobs", "score_jobs", "jobs", "risk_jobs")
SQL = reference_sql()


def job(name):
    for m in JOB_MODULES:
        mod = importlib.import_module("cohortlens.plans." + m)
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


def test_every_statement_has_a_job():
    for name in SQL:
        job(name)


@pytest.fixture(scope="module")
def folders(data_dir):
    return {"sf0.001": os.path.join(data_dir, "sf0.001"), "odd": os.path.join(data_dir, "odd")}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, folders, name, folder):
    root = folders[folder]
    con = duck(root)
    msg = compare(job(name)(spark, root), con, SQL[name])
    assert msg is None, msg
