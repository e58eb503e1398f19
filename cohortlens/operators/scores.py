"""Comorbidity scores from category presence: fixed weights, and weights learned from the label.

A score is a list of groups; a group is one or more categories. A group is present in a window
when any of the person's events in that window (visit, condition, procedure and drug concepts)
is listed under any of its categories. Presence is carried as OR-ed category mask words per
person and window, so "group present" is a bit test and a score is a sum of `when` terms.

Learned weights are fitted per score, window, age bin and group as the share of label-1 training
persons with the group present minus that share among the other training persons. The fit is one
aggregate over persons grouped by age bin; its result has 3 rows per score and window and is the
only thing broadcast back onto persons.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.sqltext import as_column, ident, literal, slug, sum_of
from cohortlens.operators.anchors import DEFAULT_SKEW, SkewPolicy, attach_anchors, hot_persons, in_window_sql
from cohortlens.operators.categories import CategoryCatalog

PERSON = "person_id"
AGE_BINS = (0, 1, 2)

# The concept column of each table whose events make score groups present.
PRESENCE_COLUMNS = {
    "visit_occurrence": "visit_concept_id",
    "condition_occurrence": "condition_concept_id",
    "procedure_occurrence": "procedure_concept_id",
    "drug_exposure": "drug_concept_id",
}


@dataclass(frozen=True)
class ScoreGroup:
    group_no: int
    categories: tuple
    weight: int | None


@dataclass(frozen=True)
class Score:
    name: str
    groups: tuple
    learned: bool

    @property
    def column_stem(self) -> str:
        return slug(self.name)


def load_scores(score_term: DataFrame) -> list:
    """Score definitions from (score, group_no, category, weight) rows, in name order.

    A score whose weights are all null is learned. The definitions become column expressions, so
    they are read whole into the driver.
    """
    rows = score_term.select("score", "group_no", "category", "weight").distinct().collect()
    by_score = {}
    for r in rows:
        by_score.setdefault(r["score"], {}).setdefault(int(r["group_no"]), []).append(r)
    scores = []
    for name in sorted(by_score):
        groups = []
        for g in sorted(by_score[name]):
            rs = by_score[name][g]
            cats = tuple(sorted({r["category"] for r in rs}))
            weights = [r["weight"] for r in rs if r["weight"] is not None]
            groups.append(ScoreGroup(g, cats, int(weights[0]) if weights else None))
        learned = all(g.weight is None for g in groups)
        scores.append(Score(name, tuple(groups), learned))
    return scores


def presence_words(window_label: str, n_words: int) -> list:
    return ["_p_%s_w%d" % (window_label, k) for k in range(n_words)]


def unknown_categories(scores, catalog: CategoryCatalog) -> list:
    """Categories that scores name but no concept set defines; they can never be present."""
    known = set(catalog.names)
    return sorted({c for s in scores for g in s.groups for c in g.categories if c not in known})


def group_present_sql(catalog: CategoryCatalog, group: ScoreGroup, window_label: str) -> str:
    """SQL test: any of the group's known categories is set in the window's presence words."""
    cats = [c for c in group.categories if c in catalog.names]
    if not cats:
        return "FALSE"
    return catalog.any_of_sql([ident(w) for w in presence_words(window_label, catalog.n_words)], cats)


def presence_masks(streams: list, anchors: DataFrame, catalog: CategoryCatalog, windows,
                   policy: SkewPolicy = DEFAULT_SKEW) -> DataFrame:
    """(person_id, _p_<window>_w<k>...) per anchored person with a categorized event.

    `streams` are (person_id, event_date, concept_id) frames. Events whose concept is in no
    category drop out at the broadcast lookup join, before the anchor shuffle.
    """
    union = None
    for s in streams:
        part = s.select(PERSON, "event_date", F.col("concept_id").cast("bigint").alias("concept_id"))
        union = part if union is None else union.unionByName(part)
    lk = catalog.lookup
    tagged = union.join(lk, "concept_id")
    # Hot persons are found by the person columns alone, before the lookup join.
    hot = hot_persons(union.select(PERSON), policy)
    anchored = attach_anchors(tagged, anchors, salt_cols=["event_date", "concept_id"], policy=policy, hot=hot)
    aggs = []
    for w in windows:
        inw = in_window_sql("day_offset", w)
        for k in range(catalog.n_words):
            aggs.append(as_column("coalesce(bit_or(CASE WHEN %s THEN w%d END), 0L)" % (inw, k),
                                  "_p_%s_w%d" % (w.label, k)))
    return anchored.groupBy(PERSON).agg(*aggs)


def fill_presence(df: DataFrame, catalog: CategoryCatalog, windows) -> DataFrame:
    """Mask words of persons without categorized events become 0."""
    names = {n for w in windows for n in presence_words(w.label, catalog.n_words)}
    return df.selectExpr(*[
        "coalesce(%s, 0L) AS %s" % (ident(c), ident(c)) if c in names else ident(c) for c in df.columns
    ])


def fixed_score_sql(score: Score, catalog: CategoryCatalog, window_label: str) -> str:
    """The weights of the score's present groups summed, each group once, as BIGINT."""
    terms = ["CASE WHEN %s THEN %d ELSE 0 END" % (group_present_sql(catalog, g, window_label), g.weight or 0)
             for g in score.groups]
    return "CAST(%s AS BIGINT)" % sum_of(terms)


def fixed_score_columns(scores, catalog: CategoryCatalog, windows) -> list:
    """`<slug(score)>_<window>` per fixed score: the weights of present groups, each group once."""
    return [as_column(fixed_score_sql(s, catalog, w.label), "%s_%s" % (s.column_stem, w.label))
            for s in scores if not s.learned for w in windows]


def group_presence_rows(masks: DataFrame, scores, catalog: CategoryCatalog, windows) -> DataFrame:
    """(person_id, time_window, score, group_no) for each present group of every score."""
    entries = [
        "CASE WHEN %s THEN named_struct('time_window', %s, 'score', %s, 'group_no', %d) END"
        % (group_present_sql(catalog, g, w.label), literal(w.label), literal(s.name), g.group_no)
        for s in scores for w in windows for g in s.groups
    ]
    if not entries:
        return masks.select(PERSON, F.lit(None).cast("string").alias("time_window"),
                            F.lit(None).cast("string").alias("score"),
                            F.lit(None).cast("int").alias("group_no")).where(F.lit(False))
    rows = "explode(filter(array(%s), x -> x IS NOT NULL))" % ", ".join(entries)
    return masks.select(PERSON, as_column(rows, "e")).select(PERSON, "e.time_window", "e.score", "e.group_no")


def fit_learned_weights(spark: SparkSession, base: DataFrame, scores, catalog: CategoryCatalog,
                        windows) -> DataFrame:
    """(score, time_window, age_bin, group_no, weight) for every learned score.

    `base` has one row per person: anchor_date, age_bin, died_after_last_visit and the presence
    words. Training persons have an anchor and an age bin. All three bins appear even when empty;
    a share over an empty class is 0. The fit is one grouped aggregate by age bin, so it combines
    persons map-side and shuffles at most three partial rows per task.
    """
    learned = [s for s in scores if s.learned]
    if not learned:
        return spark.createDataFrame([], "score string, time_window string, age_bin int, group_no int, weight double")
    train = base.where(F.col("anchor_date").isNotNull() & F.col("age_bin").isNotNull())
    y1 = "(died_after_last_visit = 1)"
    aggs = [as_column("count_if(%s)" % y1, "n1"), as_column("count_if(NOT %s)" % y1, "n0")]
    keys = []
    for si, s in enumerate(learned):
        for w in windows:
            for g in s.groups:
                p = group_present_sql(catalog, g, w.label)
                k = "%d_%s_%d" % (si, w.label, g.group_no)
                keys.append((s.name, w.label, g.group_no, k))
                aggs.append(as_column("count_if(%s AND %s)" % (y1, p), "s1_" + k))
                aggs.append(as_column("count_if(NOT %s AND %s)" % (y1, p), "s0_" + k))
    per_bin = train.groupBy("age_bin").agg(*aggs)
    bins = spark.createDataFrame([(b,) for b in AGE_BINS], "age_bin int")
    full = bins.join(F.broadcast(per_bin), "age_bin", "left")

    def share(count, total):
        return "coalesce(CAST(%s AS DOUBLE) / CASE WHEN %s > 0 THEN CAST(%s AS DOUBLE) END, 0.0D)" % (
            ident(count), ident(total), ident(total))

    entries = [
        "named_struct('score', %s, 'time_window', %s, 'group_no', %d, 'weight', %s - %s)"
        % (literal(name), literal(wl), gno, share("s1_" + k, "n1"), share("s0_" + k, "n0"))
        for name, wl, gno, k in keys
    ]
    return full.select("age_bin", as_column("explode(array(%s))" % ", ".join(entries), "e")).select(
        "e.score", "e.time_window", "age_bin", "e.group_no", "e.weight"
    )


def weights_by_bin(weights: DataFrame, scores, windows) -> DataFrame:
    """One row per age bin with an array<double> of group weights per learned score and window."""
    aggs = []
    for s in [s for s in scores if s.learned]:
        for w in windows:
            sel = "score = %s AND time_window = %s" % (literal(s.name), literal(w.label))
            aggs.append(as_column(
                "transform(sort_array(collect_list(CASE WHEN %s THEN named_struct('group_no', group_no, "
                "'weight', weight) END)), x -> x.weight)" % sel,
                "_lw_%s_%s" % (s.column_stem, w.label)))
    return weights.groupBy("age_bin").agg(*aggs)


def learned_score_sql(score: Score, catalog: CategoryCatalog, window_label: str) -> str:
    """The age bin's weights summed over the groups present in the window (0.0 without a bin)."""
    flags = "array(%s)" % ", ".join(group_present_sql(catalog, g, window_label) for g in score.groups)
    wts = ident("_lw_%s_%s" % (score.column_stem, window_label))
    return ("coalesce(aggregate(zip_with(%s, %s, (p, x) -> CASE WHEN p THEN x ELSE 0.0D END), 0.0D, "
            "(acc, x) -> acc + coalesce(x, 0.0D)), 0.0D)" % (flags, wts))


def learned_score_columns(scores, catalog: CategoryCatalog, windows) -> list:
    """`<slug(score)>_<window>`: the bin's weights summed over present groups (0.0 without a bin)."""
    return [as_column(learned_score_sql(s, catalog, w.label), "%s_%s" % (s.column_stem, w.label))
            for s in scores if s.learned for w in windows]


def apply_learned_weights(base: DataFrame, weights: DataFrame, scores, catalog: CategoryCatalog,
                          windows, keep=()) -> DataFrame:
    """person_id, *keep and one learned score column per learned score and window.

    The per-bin weight table has at most three rows, so it is broadcast onto persons.
    """
    wb = F.broadcast(weights_by_bin(weights, scores, windows))
    joined = base.join(wb, "age_bin", "left")
    return joined.select(PERSON, *keep, *learned_score_columns(scores, catalog, windows))


def warn_unknown(scores, catalog: CategoryCatalog) -> list:
    unknown = unknown_categories(scores, catalog)
    for c in unknown:
        warnings.warn("score category %r is not defined by any concept set; it adds nothing" % c)
    return unknown
