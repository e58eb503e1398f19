"""The feature job: one wide row per person, built as a single lazy DataFrame.

Stages (each a Spark operator, no driver loops over data):
  anchors      grouped max of visit starts                         shuffle on person
  blocks       one aggregate per event table, windows as predicates shuffle on person (salted)
  lags         gap stats of all tables in one pass over            shuffle on (table, person)
               (table, person, date) counts
  cohort       age, age bin and the death label                    person-keyed joins
  scores       fixed weights and learned weights over OR-ed masks  tiny aggregate + broadcast
  assembly     left joins of person-level blocks onto person rows  person-keyed joins

Only fixed vocabulary tables (category names, score definitions) and the bounded hot-person list
reach the driver, and only bounded tables (concept masks, the 3-row learned weights, the
hot-person list) are broadcast. A materialized job stores the anchors and the per-person base in
the checkpoint folder, so each is computed once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.sqltext import ident, literal
from cohortlens.session import run_folder, work_root
from cohortlens.operators.anchors import DEFAULT_SKEW, SkewPolicy, hot_persons_by_source, last_visit_anchor
from cohortlens.operators.categories import CategoryCatalog, build_catalog
from cohortlens.operators.cohort import demographics, mortality_cohort
from cohortlens.operators.events import event_stream, follow_links, persons_of
from cohortlens.operators.features import block_columns, compute_table_block
from cohortlens.operators.lags import lag_columns, time_lag_features_many
from cohortlens.operators.scores import (
    PRESENCE_COLUMNS,
    apply_learned_weights,
    fit_learned_weights,
    fixed_score_columns,
    load_scores,
    presence_words,
    warn_unknown,
)
from cohortlens.sources.tables import load_dataset, read_table, require_columns
from cohortlens.spec import FeatureSpec, TableSpec, default_spec

PERSON = "person_id"
STATIC_COLUMNS = ("person_id", "gender", "race", "ethnicity", "age_at_last_visit", "year_of_birth",
                  "month_of_birth", "visit_end_date")
STATIC_SCALED = ("age_at_last_visit", "year_of_birth", "month_of_birth", "visit_end_date")
PERSON_COLUMNS = ("person_id", "gender_concept_id", "year_of_birth", "month_of_birth", "day_of_birth",
                  "birth_datetime", "race_concept_id", "ethnicity_concept_id")


@dataclass
class FeatureResult:
    """The matrix, the learned weights used (None when there are none) and column metadata."""

    matrix: DataFrame
    weights: DataFrame | None
    scaled_columns: list
    columns: list = field(default_factory=list)
    unknown_categories: list = field(default_factory=list)
    path: str | None = None


def tables_needed(spec: FeatureSpec) -> tuple:
    """Tables the spec reads: person, visits, the optional death table, every spec table and its link."""
    names = ["person", "visit_occurrence", "death"] + [t.table for t in spec.tables]
    names += [t.descriptor.link.table for t in spec.tables if t.descriptor.link is not None]
    return tuple(dict.fromkeys(names))


def score_tables(spec: FeatureSpec) -> tuple:
    """Event tables that only feed score presence; a folder may lack them."""
    return tuple(t for t in PRESENCE_COLUMNS if t not in tables_needed(spec))


def build_features(spark: SparkSession, tables: dict, concept_set: DataFrame | None = None,
                   score_term: DataFrame | None = None, spec: FeatureSpec | None = None,
                   weights: DataFrame | None = None, policy: SkewPolicy = DEFAULT_SKEW,
                   catalog: CategoryCatalog | None = None, materialize: bool = False) -> FeatureResult:
    """Compute the whole matrix from opened tables.

    `weights` (score, time_window, age_bin, group_no, weight) replaces fitting the learned
    scores; without it they are fitted when a death table exists and left out otherwise.
    With `materialize`, the anchors and then the per-person base (features, cohort and presence
    masks) are checkpointed to the shared checkpoint folder, so fitting the weights, scoring and
    writing all read the base instead of recomputing every table block, and lost executors
    recompute nothing upstream.
    """
    spec = spec or default_spec()
    windows = spec.windows
    person = tables["person"]
    require_columns(person, "person", PERSON_COLUMNS)
    death = tables.get("death")
    anchors = last_visit_anchor(tables["visit_occurrence"])
    if materialize:
        # Every table block, the cohort and the demographics join the anchors: store them once
        # (hash-partitioned by person) instead of re-aggregating the visits for each use.
        work_root(spark)
        anchors = anchors.checkpoint(eager=True)

    if catalog is None and concept_set is not None:
        catalog = build_catalog(spark, concept_set)
    if spec.skip_unknown:
        spec = spec.with_known(catalog.names if catalog is not None else ())
    scores = load_scores(score_term) if score_term is not None else []
    unknown = warn_unknown(scores, catalog) if (scores and catalog is not None) else []
    use_presence = bool(scores) and catalog is not None

    # Event tables that make score groups present but carry no spec of their own still need
    # their presence masks; they get a spec with no measures.
    table_specs = list(spec.tables)
    if use_presence:
        for t in PRESENCE_COLUMNS:
            if t in tables and tables[t] is not None and t not in [s.table for s in table_specs]:
                table_specs.append(TableSpec(t, ()))

    measured = {ts.table for ts in spec.tables}
    tables, table_specs = follow_links(tables, table_specs)

    # Hot persons of every event table in one bounded scan of the person columns.
    hot = hot_persons_by_source(persons_of(tables, table_specs), policy)

    blocks, block_meta, mask_sources = [], [], []
    for ts in table_specs:
        pcol = PRESENCE_COLUMNS.get(ts.table) if use_presence else None
        block = compute_table_block(tables, anchors, ts, windows, catalog, pcol, policy, hot[ts.table])
        if pcol:
            renamed = {}
            for w in windows:
                for k, wn in enumerate(presence_words(w.label, catalog.n_words)):
                    renamed[wn] = "%s__%s" % (wn, ts.table)
            block = block.select(*[F.col(c).alias(renamed.get(c, c)) for c in block.columns])
            mask_sources.append(ts.table)
        blocks.append(block)
        meta = block_columns(ts, windows) if ts.table in measured else []
        if spec.with_time_lags and ts.table in measured:
            meta = meta + lag_columns(ts.table)
        block_meta.append(meta)
    if spec.with_time_lags:
        # Whole-history gaps of every spec table in one pass, joined once.
        blocks.append(time_lag_features_many(
            {ts.table: event_stream(tables[ts.table], ts.descriptor) for ts in table_specs if ts.table in measured}))

    cohort = mortality_cohort(person, anchors, death, spec.label_early, spec.label_late)
    demo = demographics(person, anchors)
    m = demo.join(cohort, PERSON, "left")
    for b in blocks:
        m = m.join(b, PERSON, "left")

    feature_cols = [c for meta in block_meta for c in meta]
    filled = [
        "coalesce(%s, %s) AS %s" % (ident(n), literal(d), ident(n)) if d is not None else ident(n)
        for n, d, _ in feature_cols
    ]
    # A group is present if any table's events set its bit: OR the per-table mask words.
    presence = []
    if use_presence:
        for w in windows:
            for wn in presence_words(w.label, catalog.n_words):
                parts = ["coalesce(%s, 0L)" % ident("%s__%s" % (wn, t)) for t in mask_sources]
                presence.append("%s AS %s" % (" | ".join(parts) if parts else "0L", ident(wn)))

    base = m.selectExpr(
        *STATIC_COLUMNS[:4], "age_at_last_visit", "year_of_birth", "month_of_birth", "visit_end_date",
        "anchor_date", "age_bin", "died_after_last_visit", *filled, *presence,
    )
    if materialize:
        base = base.checkpoint(eager=True)

    fixed = fixed_score_columns(scores, catalog, windows) if use_presence else []
    head = list(STATIC_COLUMNS) + (["died_after_last_visit"] if death is not None else [])
    feature_names = [n for n, _, _ in feature_cols]
    fitted = None
    learned_names = []
    has_learned = use_presence and any(s.learned for s in scores)
    if has_learned and (weights is not None or death is not None):
        fitted = weights if weights is not None else fit_learned_weights(spark, base, scores, catalog, windows)
        if materialize and weights is None:
            # A few rows per score; kept so the weights file and the scores read the same fit.
            fitted = fitted.checkpoint(eager=True)
        out = apply_learned_weights(base, fitted, scores, catalog, windows,
                                    keep=[*head[1:], *feature_names, *fixed])
        learned_names = [s.column_stem + "_" + w.label for s in scores if s.learned for w in windows]
    else:
        out = base.select(*head, *feature_names, *fixed)
    fixed_names = [s.column_stem + "_" + w.label for s in scores if not s.learned for w in windows] if use_presence else []
    scaled = list(STATIC_SCALED) + [n for n, _, sc in feature_cols if sc] + fixed_names + learned_names
    return FeatureResult(out, fitted, scaled, out.columns, unknown)


def feature_matrix_from_folder(spark: SparkSession, root: str, spec: FeatureSpec | None = None,
                               fmt: str = "parquet", weights: DataFrame | None = None,
                               policy: SkewPolicy = DEFAULT_SKEW, materialize: bool = False,
                               own_tables: dict | None = None) -> FeatureResult:
    """Open the tables of `root` (plus concept_set and score_term when present) and build.

    `own_tables` holds tables of the spec that the caller has as DataFrames, by name."""
    spec, own_tables = spec or default_spec(), own_tables or {}
    names = [n for n in tables_needed(spec) if n not in own_tables]
    # Each table is used several times and each date in dozens of measures, so text is typed only once.
    store = run_folder(spark, "typed_tables") if materialize and fmt != "parquet" else None
    tables = {**load_dataset(spark, root, names, fmt, optional=score_tables(spec), store=store), **own_tables}
    concept_set = read_table(spark, root, "concept_set", fmt, optional=True, store=store)
    score_term = read_table(spark, root, "score_term", fmt, optional=True, store=store)
    return build_features(spark, tables, concept_set, score_term, spec, weights, policy,
                          materialize=materialize)
