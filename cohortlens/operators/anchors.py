"""Anchors, window bounds and the skew-safe join of events to anchors.

Every windowed feature needs each event's day offset from its person's anchor (the latest visit
start). That join is keyed by person, and one person (a test patient) may hold a large share of
all rows. `attach_anchors` therefore salts the join for the few hottest persons: their events are
spread over several join keys and their anchor row is replicated to match, while everyone else
joins on the plain key. The hot list is a bounded top-k, so broadcasting it is safe.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.spec import TimeWindow

PERSON = "person_id"


def last_visit_anchor(visits: DataFrame, date_col: str = "visit_start_date",
                      person_col: str = PERSON) -> DataFrame:
    """(person_id, anchor_date): the latest non-null visit start per person.

    A plain grouped max: partial aggregation combines rows map-side, so a hot person sends at
    most one row per task through the shuffle.
    """
    return (
        visits.select(F.col(person_col).alias(PERSON), F.col(date_col).cast("date").alias("d"))
        .where(F.col("d").isNotNull())
        .groupBy(PERSON)
        .agg(F.max("d").alias("anchor_date"))
    )


def in_window(offset, w: TimeWindow):
    """after < offset <= through."""
    o = F.col(offset) if isinstance(offset, str) else offset
    return (o > F.lit(w.after)) & (o <= F.lit(w.through))


def in_window_sql(offset: str, w: TimeWindow) -> str:
    """SQL form of `in_window` for an offset given as SQL text."""
    return "(%s > %d AND %s <= %d)" % (offset, w.after, offset, w.through)


def window_bounds(anchors: DataFrame, windows) -> DataFrame:
    """(person_id, time_window, after_date, through_date) per anchored person and window.

    An event belongs to a window when after_date < event date <= through_date. Windows are
    attached with `explode` of a literal array, a per-row generator rather than a join.
    """
    spec = F.array(*[
        F.struct(F.lit(w.label).alias("time_window"), F.lit(w.after).alias("a"), F.lit(w.through).alias("b"))
        for w in windows
    ])
    return (
        anchors.select(PERSON, "anchor_date", F.explode(spec).alias("w"))
        .select(
            PERSON,
            F.col("w.time_window").alias("time_window"),
            F.date_add("anchor_date", F.col("w.a")).alias("after_date"),
            F.date_add("anchor_date", F.col("w.b")).alias("through_date"),
        )
    )


@dataclass(frozen=True)
class SkewPolicy:
    """How the event-to-anchor join treats hot persons.

    A person with more than `share` of a table's rows is hot, and its rows are spread over as many
    join keys as it holds such shares. Unset, a share is what one shuffle partition should get. At
    most 1 / share persons of a table can be hot, which bounds the broadcast list.
    """

    share: float | None = None
    enabled: bool = True


DEFAULT_SKEW = SkewPolicy()
# Rows that one task sorts or groups by person. Packed in a shuffle they take a few MB, in memory some 100 MB.
ROWS_PER_TASK = 1_000_000


def spread(rows: DataFrame, n: int, *keys: str) -> DataFrame:
    """Large `rows` dealt by `keys` over so many tasks that each gets at most about `ROWS_PER_TASK` of the `n`.

    Without this, the number of tasks is a setting, or follows the packed size, and a task's memory grows
    with the table. Smaller tables stay as they are. With fewer tasks than the setting, a join would deal
    the rows out once more.
    """
    if n <= ROWS_PER_TASK:
        return rows
    return rows.repartition(max(-(-n // ROWS_PER_TASK), int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))), *keys)


def hot_persons_by_source(frames: dict, policy: SkewPolicy = DEFAULT_SKEW) -> dict:
    """{source: ((person_id, n_splits), ...)}: the hot persons of several event tables at once.

    Both counts are combined map-side, so a hot person sends one row per task through the shuffle.
    """
    names = list(frames)
    out = {n: () for n in names}
    if not policy.enabled or not names:
        return out
    union = None
    for i, n in enumerate(names):
        part = frames[n].select(F.lit(i).alias("src"), F.col(PERSON))
        union = part if union is None else union.unionByName(part)
    share = policy.share or 1.0 / int(union.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fair = {r["src"]: r["count"] * share for r in union.groupBy("src").count().collect()}
    if not fair:
        return out
    limit = F.create_map(*[F.lit(x) for pair in fair.items() for x in pair])[F.col("src")]
    counts = union.where(F.col(PERSON).isNotNull()).groupBy("src", PERSON).agg(F.count(F.lit(1)).alias("n"))
    found = {}
    for r in counts.where(F.col("n") > limit).collect():
        found.setdefault(names[r["src"]], []).append((r[PERSON], -int(-r["n"] // fair[r["src"]])))
    out.update({n: tuple(sorted(v)) for n, v in found.items()})
    return out


def hot_persons(events: DataFrame, policy: SkewPolicy = DEFAULT_SKEW) -> tuple:
    """((person_id, n_splits), ...) for persons with more than the policy's share of the rows."""
    return hot_persons_by_source({"events": events}, policy)["events"]


def attach_anchors(events: DataFrame, anchors: DataFrame, date_col: str = "event_date",
                   salt_cols=None, policy: SkewPolicy = DEFAULT_SKEW, hot: tuple | None = None, n_rows: int = 0) -> DataFrame:
    """Inner-join events to anchors and add `anchor_date` and `day_offset`.

    `n_rows`, if known, is the number of events and decides over how many tasks they are spread.

    Events of persons without an anchor drop out. `hot` lists (person_id, n_splits) pairs, as
    found by `hot_persons` (which runs here when `hot` is None). Without hot persons this is a
    plain join on person_id. Otherwise the hot persons (a bounded, broadcast list) are salted: each
    of their rows gets a salt from a hash of `salt_cols` (deterministic, so a recomputed task
    yields the same rows) and their anchor row is replicated once per salt value. Their rows then
    spread over n_splits join tasks, and aggregations downstream combine them map-side.
    """
    if policy.enabled and hot is None:
        hot = hot_persons(events.select(PERSON), policy)
    if not policy.enabled or not hot:
        joined = spread(events, n_rows, PERSON).join(anchors, PERSON)
    else:
        spark = events.sparkSession
        hot_df = F.broadcast(spark.createDataFrame(
            [(int(p), int(n)) for p, n in hot], "%s bigint, n_splits int" % PERSON))
        cols = list(salt_cols or [c for c in events.columns if c != PERSON])
        ev = events.join(hot_df, PERSON, "left").withColumn(
            "_salt",
            F.when(F.col("n_splits").isNull(), F.lit(0)).otherwise(
                F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.col("n_splits").cast("long")).cast("int")
            ),
        ).drop("n_splits")
        anch = anchors.join(hot_df, PERSON, "left").select(
            PERSON, "anchor_date",
            F.explode(F.sequence(F.lit(0), F.coalesce(F.col("n_splits"), F.lit(1)) - 1)).alias("_salt"),
        )
        joined = spread(ev, n_rows, PERSON, "_salt").join(anch, [PERSON, "_salt"]).drop("_salt")
    return joined.withColumn("day_offset", F.datediff(F.col(date_col), F.col("anchor_date")))
