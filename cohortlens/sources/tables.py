"""Opening a folder of tables: one Parquet (or CSV) dataset per table name.

The format is "parquet", "csv", or a `TextLayout` for CSV with another delimiter or line end.

Only the columns a job uses are ever selected, so Parquet scans read just those columns.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cohortlens.sources.records import TextLayout

REQUIRED_TABLES = ("person", "visit_occurrence")
OPTIONAL_TABLES = ("death",)


class MissingTableError(ValueError):
    """A required table is absent from the input folder."""


class MissingColumnError(ValueError):
    """A column the spec needs is absent from a table."""


def table_path(root: str, name: str, fmt: str | TextLayout = "parquet") -> str:
    return "%s/%s.%s" % (root.rstrip("/"), name, "csv" if isinstance(fmt, TextLayout) else fmt)


def read_table(spark: SparkSession, root: str, name: str, fmt: str | TextLayout = "parquet",
               optional: bool = False, store: str | None = None) -> DataFrame | None:
    """Read one table; a missing optional table gives None, a missing required one an error.

    With `store`, a new folder, a table read from text is typed once and kept there."""
    path = table_path(root, name, fmt)
    try:
        if fmt == "parquet":
            return spark.read.parquet(path)
        from cohortlens.sources.csv import read_csv_table

        layout = fmt if isinstance(fmt, TextLayout) else TextLayout()
        return read_csv_table(spark, path, name, layout.sep, layout.line_end,
                              "%s/%s.parquet" % (store, name) if store else None)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            if optional:
                return None
            raise MissingTableError("table %r not found at %s" % (name, path)) from exc
        raise


def load_dataset(spark: SparkSession, root: str, names, fmt: str | TextLayout = "parquet", optional=(),
                 store: str | None = None) -> dict:
    """Open `names` (and the `optional` names) below `root`. person and visit_occurrence must
    exist; death and the `optional` tables may be absent (their entry is then None); any other
    listed table must exist. `store` is as in `read_table`."""
    out = {}
    for name in dict.fromkeys(tuple(REQUIRED_TABLES) + tuple(names) + tuple(optional)):
        out[name] = read_table(spark, root, name, fmt,
                               optional=name in OPTIONAL_TABLES or (name in optional and name not in names), store=store)
    return out


def require_columns(df: DataFrame, table: str, columns) -> None:
    """Fail with a clear message if any of `columns` is missing from `df`."""
    have = set(df.columns)
    missing = [c for c in columns if c not in have]
    if missing:
        raise MissingColumnError("table %r lacks column(s) %s" % (table, ", ".join(missing)))
