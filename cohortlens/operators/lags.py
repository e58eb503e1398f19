"""Whole-history gaps between a person's consecutive events: statistics and trend codes.

Sorting each person's raw rows by date would put a hot person's rows into one task. Instead rows
are first compacted to (person, date, n): the span of dates is fixed, so a person has at most a
few thousand such rows however many events they have. Gaps follow exactly from the compacted
form: n rows on one date give n - 1 gaps of 0, and each new date adds one gap from the previous
date. Sums, extremes and trend-code counts are computed per compacted row with `lag` over a
window sorted by date, then combined per person.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.sqltext import ident
from cohortlens.operators.anchors import spread

PERSON = "person_id"
TREND_CODES = (-1.0, -0.5, 0.0, 0.5, 1.0)
LAG_SUFFIXES = ("mean", "std", "min", "max", "rel_diff_most_freq")


def daily_counts(stream: DataFrame, keys=()) -> DataFrame:
    """(*keys, person_id, event_date, n) for dated rows; repeated rows add to n."""
    return (
        stream.where(F.col("event_date").isNotNull())
        .groupBy(*keys, PERSON, "event_date")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def trend_code_sql(prev: str, gap: str) -> str:
    """Code of the relative change r = (gap - prev) / prev between consecutive gaps, as SQL.

    Both gaps 0 give 0.0 and a zero gap followed by a positive one gives 1.0; otherwise the cuts
    are -0.75, -0.3333 (the literal value), 0.5 and 3.
    """
    r = "(CAST(%s - %s AS DOUBLE) / CAST(%s AS DOUBLE))" % (gap, prev, prev)
    return ("CASE WHEN {p} = 0 AND {g} = 0 THEN 0.0D WHEN {p} = 0 THEN 1.0D "
            "WHEN {r} < -0.75D THEN -1.0D WHEN {r} < -0.3333D THEN -0.5D WHEN {r} < 0.5D THEN 0.0D "
            "WHEN {r} < 3.0D THEN 0.5D ELSE 1.0D END").format(p=prev, g=gap, r=r)


def trend_code(prev: Column, gap: Column) -> Column:
    """`trend_code_sql` as a Column over two integer Columns."""
    r = (gap - prev).cast("double") / F.when(prev != 0, prev).cast("double")
    return (
        F.when((prev == 0) & (gap == 0), F.lit(0.0))
        .when(prev == 0, F.lit(1.0))
        .when(r < -0.75, F.lit(-1.0))
        .when(r < -0.3333, F.lit(-0.5))
        .when(r < 0.5, F.lit(0.0))
        .when(r < 3, F.lit(0.5))
        .otherwise(F.lit(1.0))
    )


def gap_rows(daily: DataFrame, keys=()) -> DataFrame:
    """Per compacted row: gap from the previous date (null for the first date), the row count,
    and the number of pairs of consecutive gaps it contributes to each trend code.

    n rows on one date form a block of n - 1 zero gaps after the gap g that reaches the date.
    Pairs inside a block are (0, 0), coded 0.0; the pair (g, 0) entering a block's zeros is coded
    -1.0 since g > 0; and the pair (last gap before, g) links the previous date to this one.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys, PERSON).orderBy("event_date")
    base = daily.select(
        *keys, PERSON, "event_date", "n",
        F.datediff("event_date", F.lag("event_date", 1).over(w)).alias("g"),
        F.lag("n", 1).over(w).alias("pn"),
        F.datediff(F.lag("event_date", 1).over(w), F.lag("event_date", 2).over(w)).alias("pg"),
    )
    # The element just before g: 0 when the previous date repeats, else the previous gap.
    between = ("CASE WHEN g IS NOT NULL AND (pn >= 2 OR pg IS NOT NULL) THEN %s END"
               % trend_code_sql("CASE WHEN pn >= 2 THEN 0 ELSE pg END", "g"))
    counts = []
    for code in TREND_CODES:
        c = "CASE WHEN b = %rD THEN 1 ELSE 0 END" % code
        if code == -1.0:
            c += " + CASE WHEN g IS NOT NULL AND n >= 2 THEN 1 ELSE 0 END"
        if code == 0.0:
            c += " + greatest(n - 2, 0)"
        counts.append("CAST(%s AS BIGINT) AS %s" % (c, _code_col(code)))
    return base.selectExpr(*keys, PERSON, "event_date", "n", "g", "%s AS b" % between).selectExpr(
        *keys, PERSON, "event_date", "n", "g", *counts)


def _code_col(code: float) -> str:
    return "c_" + str(code).replace("-", "m").replace(".", "_")


# Names of the code counts in a summary.
CODE_COLUMNS = tuple(_code_col(c) for c in TREND_CODES)


def lag_summary(rows: DataFrame, keys=()) -> DataFrame:
    """One row per (*keys, person) from `gap_rows`, which says all about the gaps of a period.

    Besides exact sums, extremes and code counts it keeps the first and last date and gap, so that the
    summary of the next period can be joined on (see `merged_summaries`).
    """
    zero = "CAST(0 AS DECIMAL(38,0))"
    return rows.groupBy(*keys, PERSON).agg(
        F.expr("sum(n)").alias("N"), F.min("event_date").alias("first_date"), F.max("event_date").alias("last_date"),
        F.expr("CASE WHEN min_by(n, event_date) >= 2 THEN 0 "
               "ELSE min_by(g, event_date) FILTER (WHERE g IS NOT NULL) END").alias("first_gap"),
        F.expr("CASE WHEN max_by(n, event_date) >= 2 THEN 0 ELSE max_by(g, event_date) END").alias("last_gap"),
        F.expr("CAST(coalesce(sum(g), 0) AS DECIMAL(38,0))").alias("sg"),
        F.expr("coalesce(sum(CAST(g AS DECIMAL(38,0)) * CAST(g AS DECIMAL(38,0))), %s)" % zero).alias("sg2"),
        F.expr("CASE WHEN max(n) >= 2 THEN 0 ELSE min(g) END").alias("ming"),
        F.expr("coalesce(max(g), CASE WHEN max(n) >= 2 THEN 0 END)").alias("maxg"),
        *[F.expr("sum(%s)" % c).alias(c) for c in CODE_COLUMNS],
    )


def merged_summaries(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """The summary of two periods from the summaries of each, without their events.

    What they lack is the gap from the last date of one to the first of the other, and the codes of the
    two pairs of gaps it makes. A person who has later events before the end of the earlier ones stops
    the job, since then neither summary says what lies between.
    """
    both = earlier.alias("a").join(later.alias("b"), PERSON, "full")
    between = "datediff(b.first_date, a.last_date)"
    codes = ("CASE WHEN a.N >= 2 AND b.N >= 1 THEN %s END" % trend_code_sql("a.last_gap", between),
             "CASE WHEN a.N >= 1 AND b.N >= 2 THEN %s END" % trend_code_sql(between, "b.first_gap"))
    overlap = ("CASE WHEN %s < 0 THEN raise_error('the periods overlap for person ' || %s) ELSE a.first_date END"
               % (between, PERSON))
    return both.selectExpr(
        PERSON, "coalesce(a.N, 0L) + coalesce(b.N, 0L) AS N", "coalesce(%s, b.first_date) AS first_date" % overlap,
        "coalesce(b.last_date, a.last_date) AS last_date",
        "coalesce(a.first_gap, %s, b.first_gap) AS first_gap" % between,
        "coalesce(b.last_gap, %s, a.last_gap) AS last_gap" % between,
        "CAST(coalesce(a.sg, 0) + coalesce(b.sg, 0) + coalesce(%s, 0) AS DECIMAL(38,0)) AS sg" % between,
        "CAST(coalesce(a.sg2, 0) + coalesce(b.sg2, 0) + coalesce({g} * CAST({g} AS BIGINT), 0) AS DECIMAL(38,0)) AS sg2"
        .format(g=between),
        "least(a.ming, b.ming, %s) AS ming" % between, "greatest(a.maxg, b.maxg, %s) AS maxg" % between,
        *["coalesce(a.{c}, 0L) + coalesce(b.{c}, 0L) + {new} AS {c}".format(c=column, new=" + ".join(
            "CASE WHEN %s = %rD THEN 1L ELSE 0L END" % (pair, code) for pair in codes))
          for column, code in zip(CODE_COLUMNS, TREND_CODES)])


def stats_of_summary(summary: DataFrame, keys=(), prefix: str = "") -> DataFrame:
    """Per (*keys, person): `<prefix>{mean,std,min,max,rel_diff_most_freq}`.

    Stats need two rows and the trend three; otherwise they are null. std is the population
    standard deviation, from exact integer sums (the sum of squares as a 38-digit decimal).
    The trend is the most frequent code, the lowest code winning ties.
    """
    m = "(N - 1)"
    var = ("CAST(CAST(%s AS DECIMAL(38,0)) * sg2 - sg * sg AS DOUBLE) / (CAST(%s AS DOUBLE) * CAST(%s AS DOUBLE))"
           % (m, m, m))
    best = "greatest(%s)" % ", ".join("named_struct('k', %s, 'neg', %rD)" % (c, -code)
                                      for c, code in zip(CODE_COLUMNS, TREND_CODES))
    return summary.selectExpr(
        *keys, PERSON,
        "CASE WHEN N >= 2 THEN CAST(sg AS DOUBLE) / CAST(%s AS DOUBLE) END AS %s" % (m, ident(prefix + "mean")),
        "CASE WHEN N >= 2 THEN sqrt(greatest(%s, 0.0D)) END AS %s" % (var, ident(prefix + "std")),
        "CASE WHEN N >= 2 THEN CAST(ming AS DOUBLE) END AS %s" % ident(prefix + "min"),
        "CASE WHEN N >= 2 THEN CAST(maxg AS DOUBLE) END AS %s" % ident(prefix + "max"),
        "CASE WHEN N >= 3 THEN -(%s).neg END AS %s" % (best, ident(prefix + "rel_diff_most_freq")),
    )


def time_lag_features(stream: DataFrame, table: str) -> DataFrame:
    """Per person with dated rows: `<table>_time_lag_{mean,std,min,max,rel_diff_most_freq}`."""
    return stats_of_summary(lag_summary(gap_rows(daily_counts(stream))), (), table + "_time_lag_")


def time_lag_features_many(streams: dict) -> DataFrame:
    """The time-lag columns of several tables at once: one row per person with dated rows in any.

    The tables' (person, date) rows are tagged with their table and unioned, so compaction, the
    date-ordered window and the statistics run once over all tables (keyed by table and person)
    instead of once per table; one grouped step then turns the per-table rows into columns.
    """
    names = list(streams)
    union = None
    for i, n in enumerate(names):
        part = streams[n].select(F.lit(i).alias("src"), PERSON, "event_date")
        union = part if union is None else union.unionByName(part)
    n = union.count()
    daily = daily_counts(spread(union, n, "src", PERSON, "event_date"), ["src"])
    per = stats_of_summary(lag_summary(gap_rows(spread(daily, n, "src", PERSON), ["src"]), ["src"]), ["src"], "x_")
    return per.groupBy(PERSON).agg(*[
        F.expr("max(CASE WHEN src = %d THEN x_%s END)" % (i, s)).alias("%s_time_lag_%s" % (n, s))
        for i, n in enumerate(names) for s in LAG_SUFFIXES
    ])


def lag_columns(table: str) -> list:
    """[(name, default, scaled)]: the stats are scaled, the trend code is not; defaults are null."""
    return [("%s_time_lag_%s" % (table, s), None, s != "rel_diff_most_freq") for s in LAG_SUFFIXES]


def expand_counts(df: DataFrame, count_col: str, chunk: int = 100_000) -> DataFrame:
    """Repeat each row `count_col` times, in chunks spread over tasks so one huge count does not
    generate all its rows in a single task."""
    n = F.col(count_col)
    pieces = df.where(n > 0).withColumn(
        "_k", F.explode(F.sequence(F.lit(0), (F.ceil(n / F.lit(chunk)) - 1).cast("int")))
    ).withColumn("_len", F.least(F.lit(chunk).cast("bigint"), n - F.col("_k") * F.lit(chunk)))
    keys = [c for c in df.columns if c != count_col] + ["_k"]
    spread = pieces.repartition(*[F.col(c) for c in keys])
    return spread.withColumn("_i", F.explode(F.array_repeat(F.lit(0), F.col("_len").cast("int")))).drop(
        "_k", "_len", "_i", count_col
    )


def event_gaps(stream: DataFrame) -> DataFrame:
    """(person_id, gap_days): one row per dated event after each person's first.

    Each new date carries the gap from the previous date; the other n - 1 rows of a date carry 0. Both
    kinds come from one pass over the counted dates.
    """
    gaps = F.array(F.struct(F.col("g").cast("int").alias("gap_days"), F.col("g").isNotNull().cast("bigint").alias("k")),
                   F.struct(F.lit(0).alias("gap_days"), (F.col("n") - 1).alias("k")))
    rows = gap_rows(daily_counts(stream)).select(PERSON, "event_date", F.explode(gaps).alias("x"))
    return expand_counts(rows.select(PERSON, "event_date", "x.*"), "k").select(PERSON, "gap_days")


def dates_by_person(stream_with_nulls: DataFrame) -> DataFrame:
    """(person_id, visit_dates): each person's dated rows as an ascending list, repeats kept.

    Rows are compacted to (date, n) first, so the grouping holds at most one entry per distinct
    date; the repeats are only expanded in the final list.
    """
    daily = stream_with_nulls.groupBy(PERSON, "event_date").agg(F.count(F.lit(1)).alias("n"))
    per = daily.groupBy(PERSON).agg(
        F.sort_array(F.collect_list(F.when(F.col("event_date").isNotNull(),
                                           F.struct("event_date", "n")))).alias("dn")
    )
    expanded = F.flatten(F.transform("dn", lambda x: F.array_repeat(x["event_date"], x["n"].cast("int"))))
    return per.select(PERSON, F.coalesce(expanded, F.array().cast("array<date>")).alias("visit_dates"))
