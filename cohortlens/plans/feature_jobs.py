"""Windowed feature jobs over single tables, category tagging, merges and summaries.

Each job is a thin naming layer over `operators.features.table_block`: it picks a table spec,
runs the one-aggregate-per-table plan and renames or reshapes the result.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import measures
from cohortlens.functions.sqltext import ident, literal
from cohortlens.operators.anchors import attach_anchors, hot_persons, hot_persons_by_source
from cohortlens.operators.categories import concept_pairs, tag_concepts
from cohortlens.operators.events import event_stream, follow_links
from cohortlens.operators.features import (
    attach_to_persons,
    block_columns,
    compute_table_block,
    features_by_key,
    output_name,
)
from cohortlens.plans.common import (
    anchors_of,
    catalog_of,
    open_tables,
    person_rows,
    renamed,
    windowed_on_persons,
)
from cohortlens.spec import DEFAULT_WINDOWS, EVENT_TABLES, OMOP_TABLES, EventTable, TableSpec, TimeWindow, default_spec

PERSON = "person_id"
VISIT_FEATURES = ("visit_count_past", "visit_count_present", "visit_concept_distinct_count_past",
                  "visit_concept_distinct_count_present", "visit_duration_past", "visit_duration_present")


def visit_features_on(tables: dict, anchors=None) -> DataFrame:
    """The six visit window features per person row (count, distinct kinds, history length)."""
    df = windowed_on_persons(tables, "visit_occurrence",
                             (measures.rows(), measures.distinct("visit_concept_id"), measures.days_since_first()),
                             anchors=anchors)
    mapping = {}
    for w in DEFAULT_WINDOWS:
        mapping["visit_occurrence_count_%s" % w.label] = "visit_count_%s" % w.label
        mapping["visit_occurrence_visit_concept_id_distinct_count_%s" % w.label] = \
            "visit_concept_distinct_count_%s" % w.label
        mapping["visit_occurrence_duration_%s" % w.label] = "visit_duration_%s" % w.label
    return renamed(df, mapping, [PERSON, *VISIT_FEATURES])


def visit_window_features(spark: SparkSession, root: str) -> DataFrame:
    """Per person: visit count, distinct visit kinds and history length in past and present."""
    return visit_features_on(open_tables(spark, root, "person", "visit_occurrence"))


def base_features(tables: dict, table: str, concept: str, extra=()) -> DataFrame:
    return windowed_on_persons(tables, table, (measures.rows(), measures.distinct(concept), measures.days_since_first()) + tuple(extra))


def drug_base_features(spark: SparkSession, root: str) -> DataFrame:
    """Per person: drug count, distinct drugs, history length and truncated quantity sum."""
    t = open_tables(spark, root, "person", "visit_occurrence", "drug_exposure")
    df = base_features(t, "drug_exposure", "drug_concept_id", (measures.total("quantity"),))
    order = [PERSON]
    for w in DEFAULT_WINDOWS:
        order += ["drug_exposure_count_%s" % w.label, "drug_exposure_drug_concept_id_distinct_count_%s" % w.label,
                  "drug_exposure_duration_%s" % w.label]
    order += ["drug_exposure_quantity_sum_%s" % w.label for w in DEFAULT_WINDOWS]
    return df.select(*order)


def measurement_base_features(spark: SparkSession, root: str) -> DataFrame:
    """Per person: measurement count, distinct concepts and history length per window."""
    t = open_tables(spark, root, "person", "visit_occurrence", "measurement")
    return base_features(t, "measurement", "measurement_concept_id")


def procedure_base_features(spark: SparkSession, root: str) -> DataFrame:
    """Per person: procedure count, distinct procedure concepts and history length per window."""
    t = open_tables(spark, root, "person", "visit_occurrence", "procedure_occurrence")
    return base_features(t, "procedure_occurrence", "procedure_concept_id")


def observation_period_features(spark: SparkSession, root: str) -> DataFrame:
    """Per person: observation periods ending in each window, their distinct period types and the
    history length, with each period dated by its end."""
    t = open_tables(spark, root, "person", "visit_occurrence", "observation_period")
    return base_features(t, "observation_period", "period_type_concept_id")


def observation_features(spark: SparkSession, root: str) -> DataFrame:
    """Per person: count, distinct concepts and history length of typed, readable observations."""
    t = open_tables(spark, root, "person", "visit_occurrence", "observation")
    df = base_features(t, "observation", "observation_concept_id")
    order = [PERSON]
    for stem in ("observation_count", "observation_observation_concept_id_distinct_count", "observation_duration"):
        order += ["%s_%s" % (stem, w.label) for w in DEFAULT_WINDOWS]
    return df.select(*order)


def visit_category_features(spark: SparkSession, root: str) -> DataFrame:
    """Per person: inpatient and outpatient visit counts and distinct care sites per window."""
    t = open_tables(spark, root, "person", "visit_occurrence", "concept_set")
    cat = catalog_of(spark, t)
    df = windowed_on_persons(t, "visit_occurrence", (
        measures.rows_in("visit_concept_id", "Inpatient"), measures.rows_in("visit_concept_id", "Outpatient"),
        measures.distinct("care_site_id")), catalog=cat)
    mapping, order = {}, [PERSON]
    for kind in ("inpatient", "outpatient"):
        for w in DEFAULT_WINDOWS:
            src = "visit_occurrence_visit_concept_id_count_%s_%s" % (kind, w.label)
            mapping[src] = "visit_occurrence_count_%s_%s" % (kind, w.label)
            order.append(mapping[src])
    order += ["visit_occurrence_care_site_id_distinct_count_%s" % w.label for w in DEFAULT_WINDOWS]
    return renamed(df, mapping, order)


def last_condition(spark: SparkSession, root: str) -> DataFrame:
    """Per person row and window: the latest defined condition concept and its categories."""
    t = open_tables(spark, root, "person", "visit_occurrence", "condition_occurrence", "concept_set")
    cat = catalog_of(spark, t)
    df = windowed_on_persons(t, "condition_occurrence", (measures.last("condition_concept_id"),))
    long = df.select(PERSON, F.explode(F.array(*[
        F.struct(F.lit(w.label).alias("time_window"),
                 F.col("condition_occurrence_condition_concept_id_last_defined_%s" % w.label).alias("last_defined"))
        for w in DEFAULT_WINDOWS])).alias("e")).select(PERSON, "e.time_window", "e.last_defined")
    tagged = cat.tag(long, "last_defined", "m")
    cats = F.expr(cat.names_in_sql([ident(w) for w in cat.word_names("m")]))
    return tagged.select(PERSON, "time_window", "last_defined", cats.alias("last_categories"))


def last_condition_flags(spark: SparkSession, root: str) -> DataFrame:
    """Per person row: for each category and window, whether the latest condition belongs to it."""
    t = open_tables(spark, root, "person", "visit_occurrence", "condition_occurrence", "concept_set")
    cat = catalog_of(spark, t)
    return windowed_on_persons(t, "condition_occurrence",
                               [measures.last_in("condition_concept_id", name) for name in cat.names], catalog=cat)


def category_row_counts(tables: dict, table: str, column: str, windows=DEFAULT_WINDOWS) -> DataFrame:
    """(person_id, time_window, category, row_count) for person rows with events in the category.

    Events meet the distinct (category, concept) pairs first, so that those in no category drop out
    before the shuffle to the anchors; an event in several categories counts once in each. The
    grouped count spreads a hot person over its (window, category) keys and combines rows map-side.
    """
    pairs = concept_pairs(tables["concept_set"]).select("category", "concept_id")
    s = event_stream(tables[table], table, [column]).withColumnRenamed(column, "concept_id").join(pairs, "concept_id")
    hot = hot_persons(tables[table].select(PERSON))
    anchored = attach_anchors(s, anchors_of(tables), hot=hot)
    spec = F.array(*[F.struct(F.lit(w.label).alias("l"), F.lit(w.after).alias("a"), F.lit(w.through).alias("b"))
                     for w in windows])
    off = F.col("day_offset")
    joined = anchored.select(PERSON, "category",
                             F.explode(F.filter(spec, lambda x: (off > x["a"]) & (off <= x["b"]))).alias("w"))
    counts = joined.groupBy(PERSON, F.col("w.l").alias("time_window"), "category").agg(
        F.count(F.lit(1)).alias("row_count"))
    return counts.join(person_rows(tables), PERSON, "left_semi")


def condition_category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per person, window and category: condition rows in that category."""
    t = open_tables(spark, root, "person", "visit_occurrence", "condition_occurrence", "concept_set")
    return category_row_counts(t, "condition_occurrence", "condition_concept_id")


def procedure_category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per person, window and category: procedure rows in that category."""
    t = open_tables(spark, root, "person", "visit_occurrence", "procedure_occurrence", "concept_set")
    return category_row_counts(t, "procedure_occurrence", "procedure_concept_id")


def drug_class_flags(spark: SparkSession, root: str) -> DataFrame:
    """Per person and window: the categories occurring among the person's drug rows."""
    t = open_tables(spark, root, "person", "visit_occurrence", "drug_exposure", "concept_set")
    counts = category_row_counts(t, "drug_exposure", "drug_concept_id")
    slug = F.lower(F.regexp_replace(F.col("category"), "[^A-Za-z0-9]", "_"))
    return counts.select(PERSON, "time_window", "category", slug.alias("slug"))


def concept_categories(spark: SparkSession, root: str) -> DataFrame:
    """Every condition concept in use with all categories listing it (ascending)."""
    t = open_tables(spark, root, "condition_occurrence", "concept_set")
    cat = catalog_of(spark, t)
    used = t["condition_occurrence"].select(F.col("condition_concept_id").alias("concept_id")).where(
        F.col("concept_id").isNotNull()).distinct()
    return tag_concepts(cat, used)


def load_concept_sets(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (category, slug, concept_id) pairs of the concept sets."""
    return concept_pairs(open_tables(spark, root, "concept_set")["concept_set"])


def merge_feature_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Full outer merge of the condition and drug count blocks, a missing side counting 0."""
    t = open_tables(spark, root, "visit_occurrence", "condition_occurrence", "drug_exposure")
    anchors = anchors_of(t)
    blocks = []
    for table in ("condition_occurrence", "drug_exposure"):
        b = compute_table_block(t, anchors, TableSpec(table, (measures.rows(),)), DEFAULT_WINDOWS)
        cols = ["%s_count_%s" % (table, w.label) for w in DEFAULT_WINDOWS]
        keep = sum((F.col(c) for c in cols[1:]), F.col(cols[0])) > 0
        blocks.append((b.where(keep), cols))
    (b1, c1), (b2, c2) = blocks
    merged = b1.join(b2, PERSON, "full")
    return merged.select(PERSON, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in c1 + c2])


def feature_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per visit feature, before defaults: its total over anchored persons (counts) or the number
    of anchored persons with a value (durations)."""
    t = open_tables(spark, root, "visit_occurrence")
    spec = TableSpec("visit_occurrence", (measures.rows(), measures.distinct("visit_concept_id"), measures.days_since_first()))
    b = compute_table_block(t, anchors_of(t), spec, DEFAULT_WINDOWS)
    aggs, names = [], []
    for w in DEFAULT_WINDOWS:
        cnt = F.col("visit_occurrence_count_%s" % w.label)
        aggs += [
            F.sum(cnt).alias("visit_count_%s" % w.label),
            F.sum(F.col("visit_occurrence_visit_concept_id_distinct_count_%s" % w.label))
            .alias("visit_concept_distinct_count_%s" % w.label),
            F.count_if(cnt > 0).alias("visit_duration_%s" % w.label),
        ]
    wide = b.agg(*aggs)
    entries = [F.struct(F.lit(n).alias("feature"), F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias("summary"))
               for n in VISIT_FEATURES]
    return wide.select(F.explode(F.array(*entries)).alias("e")).select("e.feature", "e.summary")


def table_features(spark: SparkSession, root: str, spec=None) -> DataFrame:
    """Every extraction of the default per-table spec in both windows, one pass per table,
    merged onto person rows with defaults filled."""
    spec = spec or default_spec()
    names = ["person", "visit_occurrence", "concept_set"] + [ts.table for ts in spec.tables]
    t = open_tables(spark, root, *dict.fromkeys(names))
    cat = catalog_of(spark, t)
    anchors = anchors_of(t)
    hot = hot_persons_by_source({ts.table: t[ts.table].select(PERSON) for ts in spec.tables})
    m = person_rows(t)
    meta = []
    for ts in spec.tables:
        m = m.join(compute_table_block(t, anchors, ts, spec.windows, cat, hot=hot[ts.table]), PERSON, "left")
        meta += block_columns(ts, spec.windows)
    return m.select(PERSON, *[
        (F.coalesce(F.col(n), F.lit(d)) if d is not None else F.col(n)).alias(n) for n, d, _ in meta
    ])


# Recent, older and all history before the last visit; the intervals may overlap.
HISTORY_INTERVALS = (TimeWindow("last_6_months", -180, 0), TimeWindow("years_5_to_3", -1800, -1080),
                     TimeWindow("until_last_visit", -100000, 0))


def custom_interval_features(spark: SparkSession, root: str, windows=HISTORY_INTERVALS) -> DataFrame:
    """Per person and interval of the caller's own: history length, count and distinct main concepts
    of all seven event tables."""
    t = open_tables(spark, root, "person", *EVENT_TABLES)
    anchors = anchors_of(t)
    hot = hot_persons_by_source({n: t[n].select(PERSON) for n in EVENT_TABLES})
    specs = [TableSpec(n, (measures.days_since_first(), measures.rows(),
                           measures.distinct(OMOP_TABLES[n].concept_column))) for n in EVENT_TABLES]
    m = person_rows(t)
    for ts in specs:
        m = attach_to_persons(m, compute_table_block(t, anchors, ts, windows, hot=hot[ts.table]),
                              block_columns(ts, windows))
    entries = F.array(*[F.struct(F.lit(w.label).alias("time_window"), *[
        F.col(output_name(ts.table, x, w.label)).alias(output_name(ts.table, x, "")) for ts in specs for x in ts.measures
    ]) for w in windows])
    return m.select(PERSON, F.explode(entries).alias("e")).select(PERSON, "e.*")


VISIT_EVENT_TABLES = ("condition_occurrence", "drug_exposure", "measurement", "observation", "procedure_occurrence")


def visit_level_features(spark: SparkSession, root: str) -> DataFrame:
    """One row per visit: how many conditions, drugs, measurements, observations and procedures were
    recorded during it, how many distinct concepts they have, and the quantity of drugs."""
    visit = "visit_occurrence_id"
    t = open_tables(spark, root, "visit_occurrence", *VISIT_EVENT_TABLES)
    out, order = t["visit_occurrence"].select(visit, PERSON), [visit, PERSON]
    for name in VISIT_EVENT_TABLES:
        source = replace(OMOP_TABLES[name], person_column=visit)
        wanted = (measures.rows(), measures.distinct(source.concept_column))
        order += [output_name(name, m, "") for m in wanted]
        wanted += (measures.total("quantity"),) if name == "drug_exposure" else ()
        block = features_by_key(t[name], TableSpec(name, wanted, source), visit)
        out = out.join(block, visit, "left").fillna(0, [output_name(name, m, "") for m in wanted])
    return out.select(*order, "drug_exposure_quantity_sum")


def visit_linked_conditions() -> measures.Measure:
    """An example of a caller's own aggregate: condition rows in the window recorded during a visit."""
    return measures.own("in_visit_count", lambda inside: F.count_if(inside & F.col("visit_occurrence_id").isNotNull()),
                        ("visit_occurrence_id",), default=0)


def custom_feature(spark: SparkSession, root: str, aggregates=None, table: str = "condition_occurrence",
                   source: EventTable | None = None) -> DataFrame:
    """Run caller-supplied per-person aggregates over a table and merge them into the visit
    feature matrix, each with its own default. `source` describes a table outside the OMOP layout."""
    t = open_tables(spark, root, "person", "visit_occurrence", table)
    anchors = anchors_of(t)
    own, (spec,) = follow_links(t, [TableSpec(table, tuple(aggregates or (visit_linked_conditions(),)), source)])
    block = compute_table_block(own, anchors, spec, DEFAULT_WINDOWS)
    return attach_to_persons(visit_features_on(t, anchors), block, block_columns(spec, DEFAULT_WINDOWS))


def matrix_feature_summary(spark: SparkSession, root: str, spec=None) -> DataFrame:
    """Per feature of the whole matrix, before defaults are filled: `total` for counts and sums,
    `persons` (how many anchored persons have a value) for durations, last values, flags and lag
    statistics, and one `code=<c>` row per trend code with the number of persons having it.

    One aggregate per table block and one over the lag columns, each unpivoted to
    (feature, summary, value) rows; every aggregate is global, so each block is reduced map-side
    to one row per task before its single-partition merge.
    """
    from cohortlens.operators.lags import LAG_SUFFIXES, TREND_CODES, time_lag_features_many

    spec = spec or default_spec(with_time_lags=True)
    names = ["person", "visit_occurrence", "concept_set"] + [ts.table for ts in spec.tables]
    t = open_tables(spark, root, *dict.fromkeys(names))
    cat = catalog_of(spark, t)
    anchors = anchors_of(t)
    hot = hot_persons_by_source({ts.table: t[ts.table].select(PERSON) for ts in spec.tables})
    parts = []

    def unpivot(df, entries):
        aggs = df.agg(*[F.expr(sql).alias("v%d" % i) for i, (_, _, sql) in enumerate(entries)])
        rows = ", ".join("named_struct('feature', %s, 'summary', %s, 'value', CAST(v%d AS DOUBLE))"
                         % (literal(f), literal(k), i) for i, (f, k, _) in enumerate(entries))
        return aggs.selectExpr("inline(array(%s))" % rows)

    for ts in spec.tables:
        block = compute_table_block(t, anchors, ts, spec.windows, cat, hot=hot[ts.table])
        entries = []
        for w in spec.windows:
            for m in ts.measures:
                name = output_name(ts.table, m, w.label)
                if m.additive:
                    entries.append((name, "total", "coalesce(sum(%s), 0)" % ident(name)))
                else:
                    entries.append((name, "persons", "count(%s)" % ident(name)))
        parts.append(unpivot(block, entries))
    if spec.with_time_lags:
        lags = time_lag_features_many({ts.table: event_stream(t[ts.table], ts.table) for ts in spec.tables})
        entries = []
        for ts in spec.tables:
            for suffix in LAG_SUFFIXES:
                name = "%s_time_lag_%s" % (ts.table, suffix)
                if suffix == "rel_diff_most_freq":
                    entries += [(name, "code=%r" % c, "count_if(%s = %rD)" % (ident(name), c)) for c in TREND_CODES]
                else:
                    entries.append((name, "persons", "count(%s)" % ident(name)))
        parts.append(unpivot(lags, entries))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
