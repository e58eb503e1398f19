"""From raw documents to packed training sequences, one stored table per stage.

Each stage takes (spark, documents, folder), where `folder` holds the tables the stages learn from,
and returns a DataFrame. All but the last return the columns of the documents they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.llm import mixing, packing, quality, simhash, toxicity
from cohortlens.llm.texts import table
from cohortlens.session import run_folder


def remove_toxic(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents that score below the toxicity threshold."""
    return toxicity.without_toxic(documents, toxicity.fit(documents, table(spark, folder, "labels")))


def apply_quality_rules(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents whose letters and words look like the corpus's languages."""
    return quality.well_formed(documents, quality.fit_references(documents))


def remove_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.one_per_group(documents)


def mix_sources(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """A sample in which sources, languages and topics have their target shares."""
    return mixing.sample(documents)


def pack_sequences(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document in sequences without padding."""
    return packing.pack(documents, packing.tokenizer_file())


STAGES = [
    ("toxicity", remove_toxic),
    ("quality rules", apply_quality_rules),
    ("near duplicates", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; each stage's table is written and read again."""
    out = run_folder(spark, "corpus-pipeline")
    documents = table(spark, folder, "documents")
    for number, (name, stage) in enumerate(STAGES):
        path = "%s/%d-%s" % (out, number, name.replace(" ", "-"))
        stage(spark, documents, folder).write.parquet(path)
        documents = spark.read.parquet(path)
    return documents
