"""cohortlens: person-level feature matrices from longitudinal health records on Spark.

The library turns person / visit / event tables in the common OMOP layout (or any entity and
event tables with the same shape) into one wide row per person: demographics, a mortality label,
per-table aggregates in day windows around each person's last visit, whole-history time-lag
statistics and comorbidity scores, plus a second job that z-scores the result.

Every operator is a DataFrame -> DataFrame function built from Spark SQL expressions, so
Catalyst prunes columns, pushes filters into the Parquet scan and plans the shuffles.
"""

from cohortlens.spec import DEFAULT_WINDOWS, FeatureSpec, TableSpec, TimeWindow

__all__ = ["DEFAULT_WINDOWS", "FeatureSpec", "TableSpec", "TimeWindow"]
