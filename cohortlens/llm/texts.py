"""Small text helpers shared by the operators: byte-wise words and reading one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet("%s/%s.parquet" % (folder.rstrip("/"), name))


def lowered(text: str | None) -> bytes:
    """UTF-8 bytes with A-Z lower-cased; other letters stay. A null text is empty."""
    return (text or "").encode("utf-8", "surrogatepass").lower()


def words(data: bytes) -> list:
    """Runs of bytes other than blank, tab, line feed, vertical tab, form feed, carriage return."""
    return data.split()


def remainder(column: str, modulus: int):
    """crc32 of a column's text modulo `modulus`; 0 where the column is null."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % modulus, F.lit(0))


def free_name(df: DataFrame, name: str) -> str:
    """`name`, with underscores appended until no column of `df` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
