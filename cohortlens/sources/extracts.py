"""Delimited text extracts from suppliers, imported as typed tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cohortlens.sources.records import TextLayout, read_quoted_text
from cohortlens.sources.tables import require_columns

# Columns of a drug extract and their types.
DRUG_EXTRACT = (
    "drug_exposure_id bigint, person_id bigint, drug_concept_id bigint, drug_exposure_start_date date, "
    "drug_exposure_end_date date, drug_type_concept_id bigint, quantity double, days_supply bigint, refills bigint, "
    "sig string, stop_reason string, visit_occurrence_id bigint, drug_source_value string")


def typed_cell(field: StructField, required: bool) -> Column:
    """The text of a cell as the field's type. Empty text is null; a value that can't be read, or a
    required one that is blank, stops the import."""
    text = F.col(field.name)
    if isinstance(field.dataType, StringType):
        return F.nullif(text, F.lit("")).alias(field.name)
    text = F.nullif(F.trim(text), F.lit(""))
    value = text.try_cast(field.dataType)
    problem = F.concat(F.lit("unreadable %s: " % field.name), F.coalesce(text, F.lit("(blank)")))
    wrong = value.isNull() if required else value.isNull() & text.isNotNull()
    return F.when(wrong, F.raise_error(problem).cast(field.dataType)).otherwise(value).alias(field.name)


def import_extract(spark: SparkSession, path: str, out: str, columns: str = DRUG_EXTRACT, sep: str = ";",
                   line_end: str = "\n", required: tuple = ("person_id",)) -> DataFrame:
    """Import headered text files below `path` as a table at `out`, finding columns by name.

    Cells with the delimiter, quotes or line breaks stand in double quotes, with inner quotes doubled.
    Large files are read by several tasks each.
    """
    raw = read_quoted_text(spark, path, TextLayout(sep, line_end))
    schema = StructType.fromDDL(columns)
    require_columns(raw, path, schema.names)
    raw.select(*[typed_cell(f, f.name in required) for f in schema]).write.parquet(out)
    return spark.read.parquet(out)
