"""Result comparison between a Spark DataFrame and a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb

TABLES = ("person", "visit_occurrence", "condition_occurrence", "drug_exposure", "measurement",
          "observation", "procedure_occurrence", "observation_period", "death", "concept_set", "score_term",
          "transfer_person", "transfer_visit")


def duck(root: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, t + ".parquet")
        if glob.glob(path):
            con.execute("CREATE VIEW %s AS SELECT * FROM read_parquet('%s')" % (t, path))
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v + 0.0, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v
    if hasattr(v, "__float__") and not isinstance(v, (str, dt.date)):
        return round(float(v), 6)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) if not isinstance(x, tuple)
                 else (False, "t", str(x)) for x in row)


def rows_of_spark(df):
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def rows_of_duck(con, sql):
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def close(a, b, tol=1e-6):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    return a == b


def compare(df, con, sql, tol=1e-6):
    """Return None when equal as multisets (column order by name), else a short message."""
    scols, srows = rows_of_spark(df)
    dcols, drows = rows_of_duck(con, sql)
    if sorted(scols) != sorted(dcols):
        return "columns differ: spark %s vs sql %s" % (scols, dcols)
    idx = [dcols.index(c) for c in scols]
    drows = [tuple(r[i] for i in idx) for r in drows]
    if len(srows) != len(drows):
        return "row counts differ: spark %d vs sql %d" % (len(srows), len(drows))
    srows.sort(key=_key)
    drows.sort(key=_key)
    for a, b in zip(srows, drows):
        if not all(close(x, y, tol) for x, y in zip(a, b)):
            return "first differing row: spark %s vs sql %s" % (a, b)
    return None
