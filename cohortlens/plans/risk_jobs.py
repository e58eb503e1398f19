"""Mortality risk: a fitted model over features and scores, and how well each score ranks persons."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.operators.scaling import pooled_stats, standardize, stats_dict
from cohortlens.operators.scores import apply_learned_weights, fixed_score_columns
from cohortlens.plans.feature_jobs import VISIT_FEATURES, visit_features_on
from cohortlens.plans.score_jobs import learned_weights_of, score_context, scoring_base
from cohortlens.session import run_folder, work_root
from cohortlens.sources.sidefiles import read_stats, write_stats
from cohortlens.spec import DEFAULT_WINDOWS

PERSON = "person_id"
LABEL = "died_after_last_visit"


def risk_features(spark: SparkSession, root: str) -> DataFrame:
    """Person rows with anchor, death label, age, visit features and every fixed score per window."""
    t, cat, scores, anchors, masks = score_context(spark, root, with_death=True)
    base = scoring_base(t, cat, anchors, masks).select(
        PERSON, "anchor_date", LABEL, "age_at_last_visit", *fixed_score_columns(scores, cat, DEFAULT_WINDOWS))
    return base.join(visit_features_on(t, anchors), PERSON)


def model_inputs(features: DataFrame, stats: dict) -> DataFrame:
    """Anchored persons with label 1 or 0 and the scaled columns as one vector, nulls as 0."""
    columns = [c for c in features.columns if c not in (PERSON, "anchor_date", LABEL)]
    scaled = standardize(features, stats).where(F.col("anchor_date").isNotNull()).select(
        PERSON, (F.col(LABEL) == 1).cast("int").alias("label"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in columns])
    return VectorAssembler(inputCols=columns, outputCol="features").transform(scaled).select(PERSON, "label", "features")


def fit_risk_model(features: DataFrame, folder: str, penalty: float = 0.01) -> None:
    """Fit the scaling and a logistic regression over anchored persons and save both below `folder`."""
    columns = [c for c in features.columns if c not in (PERSON, "anchor_date", LABEL)]
    write_stats(pooled_stats([features], columns), folder + "/scaling.stats")
    inputs = model_inputs(features, stats_dict(read_stats(features.sparkSession, folder + "/scaling.stats")))
    fitted_on(inputs, penalty).save(folder + "/model")


def score_risk(features: DataFrame, folder: str) -> DataFrame:
    """(person_id, label, risk) of a cohort by a saved model, without refitting."""
    stats = stats_dict(read_stats(features.sparkSession, folder + "/scaling.stats"))
    scored = LogisticRegressionModel.load(folder + "/model").transform(model_inputs(features, stats))
    return scored.select(PERSON, "label", vector_to_array("probability")[1].alias("risk"))


def fitted_on(inputs: DataFrame, penalty: float = 0.01) -> LogisticRegressionModel:
    """The logistic regression of `model_inputs`.

    The loss is the mean log loss plus penalty / 2 times the squared coefficients; it has a single
    minimum, which the tight tolerance reaches whatever the order of the rows.
    """
    return LogisticRegression(regParam=penalty, standardization=False, family="binomial", tol=1e-12,
                              maxIter=1000).fit(inputs)


def mortality_risk(spark: SparkSession, root: str) -> DataFrame:
    """Each anchored person's risk of dying within 180 days of the last visit. The features are
    stored once; without any anchored person there is nothing to fit and the result is empty."""
    out = run_folder(spark, "mortality_risk")
    risk_features(spark, root).write.parquet(out + "/features")
    features = spark.read.parquet(out + "/features")
    if features.where(F.col("anchor_date").isNotNull()).isEmpty():
        return spark.createDataFrame([], "person_id bigint, label int, risk double")
    fit_risk_model(features, out)
    return score_risk(features, out)


def ranking_quality(values: DataFrame, keys: list) -> DataFrame:
    """(*keys, positives, negatives, auc) from rows of keys, `value` and `positive`.

    `auc` is the share of (positive, negative) pairs ranked right, ties counting half. Rows are first
    counted per distinct value. Ranges of values have running totals of their own, to which the
    negatives of all lower ranges are added, so that many distinct values spread over many tasks.
    """
    work_root(values.sparkSession)
    per_value = values.groupBy(*keys, "value").agg(
        F.count_if("positive").alias("p"), F.count_if(~F.col("positive")).alias("n")).repartitionByRange(
        *keys, "value").withColumn("part", F.spark_partition_id()).checkpoint()
    lower = per_value.groupBy(*keys, "part").agg(F.sum("n").alias("in_part")).withColumn(
        "lower", F.sum("in_part").over(Window.partitionBy(*keys).orderBy("part")) - F.col("in_part"))
    below = F.col("lower") + F.sum("n").over(Window.partitionBy(*keys, "part").orderBy("value")) - F.col("n") / 2
    totals = per_value.join(lower, [*keys, "part"]).withColumn("won", F.col("p") * below).groupBy(*keys).agg(
        F.sum("p").alias("positives"), F.sum("n").alias("negatives"), F.sum("won").alias("won"))
    pairs = F.col("positives").cast("double") * F.col("negatives")
    return totals.select(*keys, "positives", "negatives", F.when(pairs > 0, F.col("won") / pairs).alias("auc"))


def cross_validated(inputs: DataFrame, folds: int = 5) -> DataFrame:
    """(person_id, label, fold, risk): each person's risk by the model of the persons in other folds.

    A person's fold is the remainder of the id. Where the other folds hold a single label, the risk is
    that label.
    """
    inputs = inputs.withColumn("fold", F.pmod(F.col(PERSON), F.lit(folds)).cast("int"))
    sizes = {r["fold"]: (r["n"], r["ones"]) for r in inputs.groupBy("fold").agg(
        F.count("*").alias("n"), F.sum("label").alias("ones")).collect()}
    parts = []
    for fold in sorted(sizes):
        own, others = inputs.where(F.col("fold") == fold), inputs.where(F.col("fold") != fold)
        n, ones = (sum(size[k] for f, size in sizes.items() if f != fold) for k in (0, 1))
        if 0 < ones < n:
            risk = vector_to_array("probability")[1]
            own = fitted_on(others).transform(own)
        else:
            risk = F.lit(float(ones > 0))
        parts.append(own.select(PERSON, "label", "fold", risk.alias("risk")))
    return reduce(DataFrame.union, parts) if parts else inputs.selectExpr(PERSON, "label", "fold", "0D AS risk")


def mortality_risk_validation(spark: SparkSession, root: str) -> DataFrame:
    """How well the mortality model ranks persons it was not fitted on, and how closely it foretells
    their deaths, per fold of a five-fold cross-validation. Scaling comes from all persons."""
    out = run_folder(spark, "mortality_risk_validation")
    risk_features(spark, root).write.parquet(out + "/features")
    features = spark.read.parquet(out + "/features")
    columns = [c for c in features.columns if c not in (PERSON, "anchor_date", LABEL)]
    inputs = model_inputs(features, stats_dict(pooled_stats([features], columns)))
    cross_validated(inputs).write.parquet(out + "/risks")
    risks = spark.read.parquet(out + "/risks")
    error = F.col("risk") - F.col("label")
    calibration = risks.groupBy("fold").agg(
        F.count("*").alias("persons"), F.sum("label").cast("bigint").alias("deaths"),
        F.sum("risk").alias("expected_deaths"), F.avg(error * error).alias("brier"))
    # Risks that differ by less than the fit's accuracy tie.
    ranked = risks.select("fold", F.round("risk", 6).alias("value"), (F.col("label") == 1).alias("positive"))
    return calibration.join(ranking_quality(ranked, ["fold"]).select("fold", "auc"), "fold")


def score_discrimination(spark: SparkSession, root: str) -> DataFrame:
    """How well each comorbidity score ranks persons who die within 180 days of their last visit
    above the others, over anchored persons."""
    _, cat, scores, base, weights = learned_weights_of(spark, root)
    wide = apply_learned_weights(base.where(F.col("anchor_date").isNotNull()), weights, scores, cat, DEFAULT_WINDOWS,
                                 keep=[LABEL, *fixed_score_columns(scores, cat, DEFAULT_WINDOWS)])
    entries = [
        F.struct(F.lit(s.name).alias("score"), F.lit(w.label).alias("time_window"), F.lit(s.learned).alias("is_learned"),
                 F.round(F.col("%s_%s" % (s.column_stem, w.label)).cast("double"), 9).alias("value"))
        for s in scores for w in DEFAULT_WINDOWS]
    # A score keeps its row when there are no persons to rank.
    names = spark.createDataFrame([(s.name, w.label, s.learned) for s in scores for w in DEFAULT_WINDOWS],
                                  "score string, time_window string, is_learned boolean")
    rows = wide.select((F.col(LABEL) == 1).alias("positive"), F.explode(F.array(*entries)).alias("e")).select(
        "e.*", "positive")
    found = ranking_quality(rows, names.columns)
    zero = F.lit(0).cast("bigint")
    return names.join(found, names.columns, "left").select(
        *names.columns, F.coalesce("positives", zero).alias("positives"), F.coalesce("negatives", zero).alias("negatives"),
        "auc")
