"""Shared building blocks of the jobs: opening tables, anchors and windowed blocks on persons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.anchors import DEFAULT_SKEW, SkewPolicy, last_visit_anchor
from cohortlens.operators.categories import CategoryCatalog, build_catalog
from cohortlens.operators.features import attach_to_persons, block_columns, compute_table_block
from cohortlens.sources.tables import read_table
from cohortlens.spec import DEFAULT_WINDOWS, TableSpec

PERSON = "person_id"


def open_tables(spark: SparkSession, root: str, *names) -> dict:
    """Read the named tables below `root`; death may be missing (None)."""
    return {n: read_table(spark, root, n, optional=(n == "death")) for n in names}


def anchors_of(tables: dict) -> DataFrame:
    return last_visit_anchor(tables["visit_occurrence"])


def catalog_of(spark: SparkSession, tables: dict) -> CategoryCatalog:
    return build_catalog(spark, tables["concept_set"])


def person_rows(tables: dict) -> DataFrame:
    return tables["person"].select(PERSON)


def windowed_on_persons(tables: dict, table: str, extractions, windows=DEFAULT_WINDOWS,
                        catalog: CategoryCatalog | None = None,
                        policy: SkewPolicy = DEFAULT_SKEW, anchors: DataFrame | None = None) -> DataFrame:
    """Person rows with every extraction of `table` per window, defaults filled."""
    spec = TableSpec(table, tuple(extractions))
    anchors = anchors if anchors is not None else anchors_of(tables)
    block = compute_table_block(tables, anchors, spec, windows, catalog, None, policy)
    return attach_to_persons(person_rows(tables), block, block_columns(spec, windows))


def renamed(df: DataFrame, mapping: dict, order=None) -> DataFrame:
    """Rename columns by `mapping` and optionally fix their order."""
    out = df.select(*[F.col(c).alias(mapping.get(c, c)) for c in df.columns])
    return out.select(*order) if order else out
