"""Typed event streams: person, event date and the value columns a job reads.

Every event table becomes a narrow frame `(person_id, event_date, <used columns>, _order)`.
Only the used columns are selected, so the Parquet scan reads just those. Undated rows are
dropped here, before any join or aggregate. Observation rows arrive as raw text and are typed
and screened first; rows whose concept or date text cannot be read are set aside.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.normalize import (
    date_text_valid,
    integer_text_valid,
    parse_date_text,
    parse_integer_text,
)
from cohortlens.functions.sqltext import ident
from cohortlens.sources.tables import MissingTableError, require_columns
from cohortlens.spec import OMOP_TABLES, EventTable

PERSON = "person_id"
OBS_TEXT_COLUMNS = ("observation_concept_id", "observation_date")


def typed_observations(obs: DataFrame) -> DataFrame:
    """Observation rows with concept and date typed, plus validity flags and a reason."""
    cid, dte = "observation_concept_id", "observation_date"
    return obs.select(
        *[c for c in obs.columns if c not in OBS_TEXT_COLUMNS],
        F.col(cid).alias("raw_concept"),
        F.col(dte).alias("raw_date"),
        parse_integer_text(cid).alias(cid),
        parse_date_text(dte).alias(dte),
        integer_text_valid(cid).alias("concept_valid"),
        date_text_valid(dte).alias("date_valid"),
    ).withColumn(
        "reason",
        F.when(~F.col("concept_valid") & ~F.col("date_valid"), F.lit("bad concept, bad date"))
        .when(~F.col("concept_valid"), F.lit("bad concept"))
        .when(~F.col("date_valid"), F.lit("bad date")),
    )


OBSERVATION_OUTPUT = ("observation_id", "person_id", "observation_concept_id", "observation_date",
                      "observation_type_concept_id", "value_as_number", "value_as_string")


def parsed_observations(obs: DataFrame) -> DataFrame:
    """Rows whose concept and date text are both readable (null counts as readable), typed."""
    t = typed_observations(obs)
    keep = [c for c in OBSERVATION_OUTPUT if c in t.columns]
    return t.where(F.col("concept_valid") & F.col("date_valid")).select(*keep)


def quarantined_observations(obs: DataFrame) -> DataFrame:
    """Rows set aside: id, person, the raw concept and date text, and why."""
    t = typed_observations(obs)
    return t.where(F.col("reason").isNotNull()).select(
        "observation_id", PERSON,
        F.col("raw_concept").alias("observation_concept_id"),
        F.col("raw_date").alias("observation_date"),
        "reason",
    )


def follow_links(tables: dict, specs) -> tuple:
    """`tables` and table specs in which every table has a column of persons.

    A table with a link is joined to the table that knows its persons. Rows without a key, or with one
    that the other table lacks, belong to nobody and drop out.
    """
    tables, found = dict(tables), []
    for ts in specs:
        link = ts.descriptor.link
        if link is not None:
            if tables.get(link.table) is None:
                raise MissingTableError("table %r is linked through %r, which is missing" % (ts.table, link.table))
            rows = tables[ts.table]
            require_columns(rows, ts.table, [ts.descriptor.person_column])
            require_columns(tables[link.table], link.table, [link.key, link.person_column])
            person = "person of " + ts.descriptor.person_column
            owners = tables[link.table].select(F.col(link.key).alias("key of " + link.table),
                                               F.col(link.person_column).alias(person))
            tables[ts.table] = rows.join(
                owners, rows[ts.descriptor.person_column] == owners["key of " + link.table]).drop("key of " + link.table)
            ts = replace(ts, source=replace(ts.descriptor, person_column=person, link=None))
        found.append(ts)
    return tables, found


def persons_of(tables: dict, specs) -> dict:
    """{table: its rows' persons} for the search for hot persons."""
    return {ts.table: tables[ts.table].select(F.col(ident(ts.descriptor.person_column)).alias(PERSON)) for ts in specs}


def event_stream(df: DataFrame, table: str | EventTable, columns=(), order_column: str | None = None,
                 keep_undated: bool = False) -> DataFrame:
    """(person_id, event_date, *columns, _order) for one table, undated rows dropped.

    `_order` breaks same-day ties for last-value features (the row id unless another column is
    named). Observation text is typed first and unreadable rows are left out.
    """
    desc = OMOP_TABLES[table] if isinstance(table, str) else table
    if desc.date_is_text:
        df = typed_observations(df).where("concept_valid AND date_valid")
    order_column = order_column or desc.id_column
    need = [desc.person_column, desc.date_column] + list(columns)
    if order_column:
        need.append(order_column)
    require_columns(df, desc.name, need)
    cols = [F.col(desc.person_column).alias(PERSON), F.col(desc.date_column).cast("date").alias("event_date")]
    for c in dict.fromkeys(columns):
        cols.append(F.col(c))
    cols.append((F.col(order_column) if order_column else F.lit(None).cast("bigint")).alias("_order"))
    out = df.select(*cols)
    if not keep_undated:
        out = out.where(F.col("event_date").isNotNull())
    return out
