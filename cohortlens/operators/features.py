"""Windowed per-table features: every measure of a table spec in one aggregate.

Plan shape per table: scan only the used columns -> drop undated rows -> tag category masks
(small lookup) -> join anchors (salted for hot persons) -> one `groupBy(person_id).agg(...)`
holding every measure for every window as a conditional aggregate. Overlapping windows cost no
extra rows or scans: window membership is a predicate inside each aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.sqltext import ident, literal
from cohortlens.measures import Measure, WindowAggregates
from cohortlens.operators.anchors import DEFAULT_SKEW, SkewPolicy, attach_anchors, hot_persons, in_window_sql
from cohortlens.operators.categories import CategoryCatalog
from cohortlens.operators.events import event_stream
from cohortlens.spec import TableSpec

PERSON = "person_id"


def output_name(table: str, measure: Measure, window_label: str) -> str:
    return "_".join(filter(None, (table, measure.name, window_label)))


def block_columns(tspec: TableSpec, windows) -> list:
    """[(name, default, scaled)] of a table block, per window then per measure."""
    return [(output_name(tspec.table, m, w.label), m.default, m.scaled) for w in windows for m in tspec.measures]


def tagged_events(stream: DataFrame, tspec: TableSpec, catalog: CategoryCatalog | None,
                  presence_column: str | None = None) -> tuple:
    """The events with mask words for each column whose categories are used, and {column: words}."""
    columns = [m.columns[0] for m in tspec.measures if m.category is not None]
    columns = list(dict.fromkeys(columns + ([presence_column] if presence_column else [])))
    if columns and catalog is None:
        raise ValueError("table %r uses categories but no concept sets were given" % tspec.table)
    masks = {}
    for c in columns:
        stream = catalog.tag(stream, c, "_m_" + c)
        masks[c] = [ident(w) for w in catalog.word_names("_m_" + c)]
    return stream, masks


def distinct_values(events: DataFrame, key: str, column: str, windows: dict) -> DataFrame:
    """Distinct non-null values of a column per key, for each {name: SQL test} in `windows`.

    The first grouping is by key and value, so that no task gets all values of a large group. The
    second adds up one row per key from each task.
    """
    values = events.where(F.col(column).isNotNull()).groupBy(key, column).agg(*[
        F.bool_or(F.expr(inside)).alias(name) for name, inside in windows.items()])
    return values.groupBy(key).agg(*[F.count_if(F.col(ident(name))).alias(name) for name in windows])


def measure_events(events: DataFrame, key: str, tspec: TableSpec, windows: dict, masks: dict,
                   catalog: CategoryCatalog | None = None, presence_column: str | None = None) -> DataFrame:
    """One row per key: every measure in every window, where `windows` maps labels to SQL tests.

    Values are null where a window holds nothing. With `presence_column`, hidden mask words
    `_p_<window>_w<k>` tell which categories that column's events belong to, for scores. Every
    aggregate is SQL text handed to the JVM once, so hundreds of columns stay quick to plan.
    """
    aggregates, results, many = {}, [], {}
    for label, inside in windows.items():
        window = WindowAggregates(label, inside, masks, catalog)
        results += ["%s AS %s" % (m.value(window), ident(output_name(tspec.table, m, label))) for m in tspec.measures]
        if presence_column:
            results += ["coalesce(%s, 0L) AS %s" % (word, ident("_p_%s_w%d" % (label, k)))
                        for k, word in enumerate(window.seen_masks(presence_column))]
        aggregates.update(window.found)
        for name, column in window.many.items():
            many.setdefault(column, {})[name] = inside
    aggregates = aggregates or {"_rows": F.count("*")}
    found = events.groupBy(key).agg(*[
        (a if isinstance(a, Column) else F.expr(a)).alias(name) for name, a in aggregates.items()])
    for column, windows_of in many.items():
        found = found.join(distinct_values(events, key, column, windows_of), key, "left")
    return found.selectExpr(ident(key), *results)


def table_block(stream: DataFrame, anchors: DataFrame, tspec: TableSpec, windows,
                catalog: CategoryCatalog | None = None, presence_column: str | None = None,
                policy: SkewPolicy = DEFAULT_SKEW, hot: tuple | None = None, n_rows: int = 0) -> DataFrame:
    """One row per anchored person with events: all measures of `tspec` in every window.

    `stream` is `event_stream(...)` of the table with the spec's columns, and `n_rows` its size if known. `fill_defaults` supplies
    each column's default after the join onto persons.
    """
    events, masks = tagged_events(stream, tspec, catalog, presence_column)
    events = attach_anchors(events, anchors, salt_cols=[c for c in stream.columns if c != PERSON], policy=policy,
                            hot=hot, n_rows=n_rows)
    inside = {w.label: in_window_sql("day_offset", w) for w in windows}
    return measure_events(events, PERSON, tspec, inside, masks, catalog, presence_column)


def features_by_key(table: DataFrame, tspec: TableSpec, key: str, catalog: CategoryCatalog | None = None) -> DataFrame:
    """The measures of `tspec` per value of any key column, over all dated events and without anchors.

    `tspec.source` names the key as its person column. Events without a key are left out. Measures
    that count days from the anchor have no meaning here.
    """
    stream = event_stream(table, tspec.descriptor, list(tspec.columns)).where(F.col(PERSON).isNotNull())
    events, masks = tagged_events(stream, tspec, catalog)
    return measure_events(events.withColumnRenamed(PERSON, key), key, tspec, {"": "TRUE"}, masks, catalog)


def fill_defaults(df: DataFrame, columns) -> DataFrame:
    """coalesce each listed (name, default, scaled) column with its default."""
    names = {n: d for n, d, _ in columns}
    return df.selectExpr(*[
        "coalesce(%s, %s) AS %s" % (ident(c), literal(names[c]), ident(c))
        if c in names and names[c] is not None else ident(c)
        for c in df.columns
    ])


def attach_to_persons(persons: DataFrame, block: DataFrame, columns) -> DataFrame:
    """Left join a block onto person rows (one output row per person row), then fill defaults."""
    return fill_defaults(persons.join(block, PERSON, "left"), columns)


def compute_table_block(tables: dict, anchors: DataFrame, tspec: TableSpec, windows,
                        catalog: CategoryCatalog | None = None, presence_column: str | None = None,
                        policy: SkewPolicy = DEFAULT_SKEW, hot: tuple | None = None) -> DataFrame:
    """Read the table from `tables`, check the spec against it and build its block.

    `hot` is the table's hot-person list (see `anchors.hot_persons`); None finds it here."""
    if tspec.table not in tables or tables[tspec.table] is None:
        raise ValueError("unknown or missing table %r" % tspec.table)
    if catalog is not None:
        for c in tspec.categories:
            catalog.index(c)
    extra = [presence_column] if presence_column else []
    if hot is None and policy.enabled:
        hot = hot_persons(tables[tspec.table].select(F.col(tspec.descriptor.person_column).alias(PERSON)), policy)
    stream = event_stream(tables[tspec.table], tspec.descriptor, list(tspec.columns) + extra)
    n_rows = tables[tspec.table].count() if policy.enabled else 0
    return table_block(stream, anchors, tspec, windows, catalog, presence_column, policy, hot, n_rows)
