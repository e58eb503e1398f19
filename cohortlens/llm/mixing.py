"""Mixing documents so that sources, languages and topics get their target shares of the tokens.

Documents fall into cells of equal source, language and topic. Iterative proportional fitting rakes
the cells' token weights: in turn for each of the three, every value's weights are scaled to its
target share, until no share misses its target by more than `TOLERANCE`. No cell can give more than
all its tokens, so its weight is held at that bound. A cell's weight against its tokens is the
probability with which each of its documents stays; a hash of the document decides.

Targets not given are the values' own shares raised to the power `FLATTEN` and scaled to 1, which
lifts small values and damps a dominant source. No value gets more than all it has, so these targets
cost nothing beyond `FRACTION`. Targets that the caller states are taken seriously: where full cells
keep one out of reach, a smaller part of the corpus is kept. What is missed all the same is told in a
warning, and per value by `achieved_shares`.

The topic comes from short word lists, or from a column that the caller names. Null values count as the value "unknown", and a null
or empty text has no tokens: it stays with its cell's probability, or 1 in a cell without tokens.
Repeated rows share one fate.

All steps are DataFrame expressions. Only the deviation and the number of cells reach the driver.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.texts import free_name, table
from cohortlens.session import work_root

FRACTION = 0.75  # share of all tokens to keep, if the targets allow it
FLATTEN = 0.7
TOLERANCE = 0.002
MAX_ROUNDS = 120
ROUNDS_AT_ONCE = 4  # rounds between two checkpoints
SHRINK = 0.9  # step by which less is kept while full cells keep a target out of reach
BROADCAST_CELLS = 100_000  # more cells than this are raked in several tasks and joined by shuffling the documents' keys
SEED = 42
WORDS = r"[^ \t-\r]+"

# Words that place a text in a topic; the first topic with a match counts.
TOPICS = {
    "legal": ("license", "licence", "copyright", "rights reserved", "liability"),
    "contact": ("@", "phone", "call us", "contact us"),
    "web": ("http", "www.", "cookie"),
}
DIMENSIONS = ("source", "lang", "topic")


def topic_of(small: Column, topics: dict | None = None) -> Column:
    """Topic of a lower-cased text by its first matching word list, else "general"."""
    out = F.lit("general")
    for name, found in reversed(list((topics or TOPICS).items())):
        hit = F.lit(False)
        for word in found:
            hit = hit | F.contains(small, F.lit(word))
        out = F.when(hit, F.lit(name)).otherwise(out)
    return out


def default_shares(held: DataFrame, fraction: float) -> DataFrame:
    """`held` (a value and its share of all tokens) with `share`, its target when `fraction` is kept."""
    wanted, limit = F.pow("held", F.lit(FLATTEN)), F.col("held") / F.lit(fraction)
    scale = 1 / held.agg(F.sum(wanted)).first()[0]
    while True:
        # Values that can't give their part give all they have, and the others share the rest.
        short = wanted * F.lit(scale) > limit
        left, weight = held.agg(1 - F.sum(F.when(short, limit).otherwise(0.0)),
                                F.sum(F.when(short, 0.0).otherwise(wanted))).first()
        if weight <= 0 or left / weight <= scale * (1 + 1e-9):
            return held.withColumn("share", F.least(wanted * F.lit(scale), limit))
        scale = left / weight


def rake(cells: DataFrame, targets: dict | None = None, fraction: float = FRACTION) -> DataFrame:
    """Cells (source, lang, topic, tokens) with `probability`: the share of each cell's tokens to keep.

    `targets` may give shares per value for each dimension, as {"lang": {"en": 0.5, ...}, ...}. Values
    it leaves out get nothing, and the shares of values without tokens go to the others. `fraction` is
    the most to keep of all tokens. Targets that contradict each other are met as far as they can be.
    The columns `target_source`, `target_lang` and `target_topic` repeat each value's target.
    """
    work_root(cells.sparkSession)
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    if not total:
        return cells.select(*DIMENSIONS, "tokens", F.lit(1.0).alias("probability"),
                            *[F.lit(0.0).alias("target_" + d) for d in DIMENSIONS])
    state, shares = cells.withColumn("weight", F.col("tokens") / F.lit(float(total))), []
    for d in DIMENSIONS:
        goal = (targets or {}).get(d)
        own = cells.where("tokens > 0").groupBy(d).agg((F.sum("tokens") / total).alias("held"))
        if goal is None:
            shares.append(own)
            continue
        own = own.join(cells.sparkSession.createDataFrame(
            [(str(k), float(v)) for k, v in goal.items()], "%s string, share double" % d), d)
        # No value can give more than all its tokens.
        scale, spare = own.agg(F.sum("share"), F.min(F.when(F.col("share") > 0, F.col("held") / F.col("share")))).first()
        fraction = min(fraction, (spare or 1.0) * (scale or 1.0))
        shares.append(own.withColumn("share", F.col("share") / F.lit(scale or 1.0)))
    for d, own in zip(DIMENSIONS, shares):
        own = own if "share" in own.columns else default_shares(own, fraction)
        own = own.select(d, F.col("share").alias("target_" + d))
        state = state.join(own, d, "left").fillna(0.0, ["target_" + d])
    # `most` is the weight at which a cell gives all its tokens.
    state = state.withColumn("most", F.col("tokens") / F.lit(total * fraction)).checkpoint()
    few = state.count() <= BROADCAST_CELLS
    for _ in range(0, MAX_ROUNDS, ROUNDS_AT_ONCE):
        # In one partition the windows need no shuffle; else each of them is a stage that the driver has to keep.
        state = state.coalesce(1) if few else state
        for _ in range(ROUNDS_AT_ONCE):
            state = state.withColumn("before", F.col("weight"))
            for d in DIMENSIONS:
                # One row per cell, however many documents it has, so even a dominant value is small here.
                total_weight = F.sum("weight").over(Window.partitionBy(d))
                scaled = F.col("weight") * F.col("target_" + d) / total_weight
                state = state.withColumn("weight", F.when(total_weight > 0, F.least(scaled, F.col("most"))).otherwise(0.0))
        gaps = [F.abs(F.sum("weight").over(Window.partitionBy(d)) - F.col("target_" + d)) for d in DIMENSIONS]
        state = state.withColumn("gap", F.greatest(*gaps)).checkpoint()
        gap, moved, full = state.agg(
            F.max("gap"), F.sum(F.abs(F.col("weight") - F.col("before"))),
            F.count_if((F.col("tokens") > 0) & (F.col("weight") >= F.col("most")))).first()
        if gap <= TOLERANCE or moved <= TOLERANCE and not full:
            break
        if moved <= TOLERANCE and not targets:
            break
        if moved <= TOLERANCE:
            state = state.withColumn("most", F.col("most") / SHRINK)
    if gap > TOLERANCE:
        warnings.warn("a share misses its target by %.3f; achieved_shares tells which" % gap)
    probability = F.when(F.col("most") > 0, F.least(F.lit(1.0), F.col("weight") / F.col("most"))).otherwise(1.0)
    return state.select(*DIMENSIONS, "tokens", probability.alias("probability"), *["target_" + d for d in DIMENSIONS])


def achieved_shares(raked: DataFrame) -> DataFrame:
    """dimension, value, target and share (of the tokens kept) for each value in the result of `rake`."""
    kept = F.col("tokens") * F.col("probability")
    total = raked.agg(F.sum(kept)).first()[0] or 1.0
    values = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value"), F.col("target_" + d).alias("target"))
                       for d in DIMENSIONS])
    return raked.select(kept.alias("kept"), F.explode(values).alias("v")).groupBy("v.dimension", "v.value").agg(
        F.max("v.target").alias("target"), (F.sum("kept") / total).alias("share"))


def with_cell(documents: DataFrame, cell: str, topic: str | None = None) -> DataFrame:
    """`documents` with a struct column `cell` of source, lang and topic (by word lists, or the column `topic`)."""
    small = free_name(documents, "small")
    # A step of its own, so that each text is lower-cased once and not once per word looked for.
    return documents.withColumn(small, F.lower(F.coalesce("text", F.lit("")))).withColumn(cell, F.struct(
        F.coalesce(F.col("source").cast("string"), F.lit("unknown")).alias("source"),
        F.coalesce(F.col("lang").cast("string"), F.lit("unknown")).alias("lang"),
        (F.coalesce(F.col(topic).cast("string"), F.lit("unknown")) if topic else topic_of(F.col(small))).alias("topic"),
    )).drop(small)


def weigh(documents: DataFrame, targets: dict | None = None, fraction: float = FRACTION,
          topic: str | None = None) -> DataFrame:
    """`documents` with a struct column `mix`: source, lang, topic, probability and sampled."""
    tokens = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORDS))
    cell, chance = free_name(documents, "cell"), free_name(documents, "probability")
    placed = with_cell(documents, cell, topic)
    cells = placed.select(F.col(cell).alias("cell"), tokens.alias("tokens")).groupBy("cell").agg(
        F.sum("tokens").cast("bigint").alias("tokens")).select("cell.*", "tokens")
    work_root(documents.sparkSession)
    chances = rake(cells.checkpoint(), targets, fraction).select(
        F.struct(*DIMENSIONS).alias("cell"), "probability")
    chances = chances.toDF(cell, chance)
    if chances.count() <= BROADCAST_CELLS:
        chances = F.broadcast(chances)
    draw = F.pmod(F.xxhash64("doc_id", "text", F.lit(SEED)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return (
        placed.join(chances, cell)
        .withColumn("mix", F.struct(F.col(cell + ".source"), F.col(cell + ".lang"), F.col(cell + ".topic"),
                                    F.col(chance).alias("probability"), (draw < F.col(chance)).alias("sampled")))
        .drop(cell, chance)
    )


def sample(documents: DataFrame, targets: dict | None = None, fraction: float = FRACTION,
           topic: str | None = None) -> DataFrame:
    """The sampled rows of `documents`, all columns unchanged."""
    columns = documents.columns
    renamed = documents.withColumnRenamed("mix", free_name(documents, "mix")) if "mix" in columns else documents
    return weigh(renamed, targets, fraction, topic).where("mix.sampled").drop("mix").toDF(*columns)


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's cell, the probability with which it stays, and whether it does."""
    return weigh(table(spark, folder, "documents")).select("doc_id", "mix.*")
