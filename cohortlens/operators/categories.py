"""Concept categories as a broadcast bitmask lookup.

A concept may sit in several overlapping categories. Joining events to the raw
(category, concept_id) pairs would repeat events once per category and inflate counts and sums,
so the pairs are collapsed to one row per concept carrying one 64-bit mask word per 64
categories. Events get their masks through a left join, which Spark turns into a map-side one when
the lookup is small, and "is in category k" becomes a bit test inside whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.sqltext import any_true, as_column, ident, literal


def concept_pairs(concept_set: DataFrame) -> DataFrame:
    """Distinct (category, slug, concept_id) rows; an id listed twice in a category appears once."""
    slug_col = F.lower(F.regexp_replace(F.col("category"), "[^A-Za-z0-9]", "_"))
    return (
        concept_set.select("category", F.col("concept_id").cast("bigint").alias("concept_id"))
        .where(F.col("category").isNotNull() & F.col("concept_id").isNotNull())
        .distinct()
        .select("category", slug_col.alias("slug"), "concept_id")
    )


@dataclass
class CategoryCatalog:
    """Ordered category names and the per-concept mask lookup."""

    names: tuple
    lookup: DataFrame  # concept_id, w0, w1, ...

    @property
    def n_words(self) -> int:
        return max(1, (len(self.names) + 63) // 64)

    def index(self, name: str) -> int:
        try:
            return self.names.index(name)
        except ValueError:
            raise ValueError("unknown category %r" % name) from None

    def word_names(self, prefix: str) -> list:
        return ["%s_w%d" % (prefix, k) for k in range(self.n_words)]

    def tag(self, events: DataFrame, column: str, prefix: str) -> DataFrame:
        """Add mask words `<prefix>_w<k>` for the concept in `column`: 0 when it is in no category,
        null when there is no concept.

        Spark broadcasts the lookup while it is small. Beyond that, adaptive execution splits the
        rows of frequent and of missing concepts over several tasks.
        """
        words = self.word_names(prefix)
        key = "_cid_" + prefix
        lk = self.lookup.select(F.col("concept_id").alias(key),
                                *[F.col("w%d" % k).alias(words[k]) for k in range(self.n_words)])
        return events.join(lk, F.col(column) == F.col(key), "left").select(*events.columns, *[
            F.when(F.col(column).isNotNull(), F.coalesce(F.col(w), F.lit(0).cast("long"))).alias(w) for w in words])

    def bit(self, name: str) -> tuple:
        """(word index, bit mask as a signed 64-bit value) of category `name`."""
        i = self.index(name)
        m = 1 << (i % 64)
        return i // 64, m - (1 << 64) if m >= 1 << 63 else m

    def has_sql(self, words, name: str) -> str:
        """SQL test of category `name` in mask words given as SQL references."""
        k, m = self.bit(name)
        return "((%s & %dL) != 0)" % (words[k], m)

    def any_of_sql(self, words, names) -> str:
        """SQL test of any of `names`: one AND-mask per word, OR-ed together."""
        masks = [0] * self.n_words
        for n in names:
            k, m = self.bit(n)
            masks[k] |= m
        terms = ["((%s & %dL) != 0)" % (words[k], m) for k, m in enumerate(masks) if m]
        return any_true(terms)

    def names_in_sql(self, words) -> str:
        """SQL array of the category names set in the mask words, in ascending name order."""
        if not self.names:
            return "CAST(array() AS ARRAY<STRING>)"
        items = ["CASE WHEN %s THEN %s END" % (self.has_sql(words, n), literal(n)) for n in sorted(self.names)]
        return "filter(array(%s), x -> x IS NOT NULL)" % ", ".join(items)


def build_catalog(spark: SparkSession, concept_set: DataFrame, names=None) -> CategoryCatalog:
    """Index the categories (sorted by name unless `names` fixes the order) and build the lookup.

    The category names come to the driver because they become column names. The lookup is kept in
    memory once built, so Spark knows its true size when it chooses how to join it.
    """
    pairs = concept_pairs(concept_set)
    if names is None:
        names = sorted(r["category"] for r in pairs.select("category").distinct().collect())
    names = tuple(names)
    idx = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "category string, idx int")
    words = [
        as_column("coalesce(bit_or(CASE WHEN idx DIV 64 = %d THEN shiftleft(CAST(1 AS BIGINT), idx %% 64) END), 0L)"
                  % k, "w%d" % k)
        for k in range(max(1, (len(names) + 63) // 64))
    ]
    lookup = pairs.join(idx, "category").groupBy("concept_id").agg(*words).persist()
    lookup.count()
    return CategoryCatalog(names, lookup)


def tag_concepts(catalog: CategoryCatalog, concepts: DataFrame, column: str = "concept_id") -> DataFrame:
    """(concept_id, categories, n_categories): every category listing each concept, ascending."""
    tagged = catalog.tag(concepts.select(F.col(column).alias("concept_id")), "concept_id", "m")
    cats = as_column(catalog.names_in_sql([ident(w) for w in catalog.word_names("m")]))
    return tagged.select("concept_id", cats.alias("categories")).select(
        "concept_id", "categories", F.size("categories").cast("int").alias("n_categories")
    )
