"""Features of a further site by what an earlier site saved, so that one model serves both."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators.categories import build_catalog
from cohortlens.operators.scaling import standardize, stats_dict
from cohortlens.operators.scores import PRESENCE_COLUMNS, apply_learned_weights, load_scores, presence_masks
from cohortlens.plans.common import anchors_of
from cohortlens.plans.scaling_jobs import SCALED, visit_matrix_of
from cohortlens.plans.score_jobs import event_streams, scoring_base
from cohortlens.sources.records import TextLayout
from cohortlens.sources.sidefiles import read_stats, read_weights
from cohortlens.sources.tables import REQUIRED_TABLES, load_dataset
from cohortlens.spec import DEFAULT_WINDOWS

PERSON = "person_id"


def site_features(spark: SparkSession, root: str, concept_set: DataFrame, score_term: DataFrame, stats: str,
                  weights: str, fmt: str | TextLayout = "parquet") -> DataFrame:
    """Person rows of the site at `root` with scaled visit features and learned scores per window.

    `stats` and `weights` are files that another site saved; nothing is fitted here. The folder needs
    persons and visits. Scores use whatever other event tables it has, and a death table is not needed.
    """
    tables = load_dataset(spark, root, (), fmt, optional=[t for t in PRESENCE_COLUMNS if t not in REQUIRED_TABLES])
    scaled = standardize(visit_matrix_of(tables), stats_dict(read_stats(spark, stats)))
    catalog, scores, anchors = build_catalog(spark, concept_set), load_scores(score_term), anchors_of(tables)
    masks = presence_masks(event_streams(tables), anchors, catalog, DEFAULT_WINDOWS)
    learned = apply_learned_weights(scoring_base(tables, catalog, anchors, masks),
                                    read_weights(spark, weights, scores, DEFAULT_WINDOWS), scores, catalog, DEFAULT_WINDOWS)
    return scaled.join(learned, PERSON).select(PERSON, *SCALED, *learned.columns[1:])
