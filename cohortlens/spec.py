"""Declarative feature specs: day windows, event tables and the measures taken over them.

A spec says *what* to compute; `cohortlens.operators.features` turns it into one aggregate per
table. Output column names follow `<table>_<measure>_<window>`.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass, replace

from cohortlens import measures


@dataclass(frozen=True)
class TimeWindow:
    """Day offsets around the anchor: an event belongs if after < offset <= through."""

    label: str
    after: int
    through: int

    def __post_init__(self):
        if self.after >= self.through:
            raise ValueError("window %r is empty: %d >= %d" % (self.label, self.after, self.through))


# The two default windows: the distant past, and the year before the anchor plus half a year after.
DEFAULT_WINDOWS = (TimeWindow("past", -100000, -360), TimeWindow("present", -360, 180))


@dataclass(frozen=True)
class Link:
    """How a table without a person column finds the person: through `table`, where a row's key is in
    the column `key` and names one `person_column`."""

    table: str
    key: str
    person_column: str = "person_id"


@dataclass(frozen=True)
class EventTable:
    """How to read one event table: its person, date, id and order columns.

    `date_is_text` marks tables whose dates and concepts arrive as raw text (observation), which
    are typed and screened before use. With a `link`, `person_column` holds the key to follow.
    """

    name: str
    date_column: str
    concept_column: str | None = None
    id_column: str | None = None
    person_column: str = "person_id"
    date_is_text: bool = False
    link: Link | None = None


# Table descriptors for the OMOP layout: event date, main concept and row id of each table.
OMOP_TABLES = {
    "person": EventTable("person", "birth_datetime", None, "person_id"),
    "visit_occurrence": EventTable("visit_occurrence", "visit_start_date", "visit_concept_id",
                                   "visit_occurrence_id"),
    "condition_occurrence": EventTable("condition_occurrence", "condition_start_date",
                                       "condition_concept_id", "condition_occurrence_id"),
    "observation_period": EventTable("observation_period", "observation_period_end_date",
                                     "period_type_concept_id", "observation_period_id"),
    "observation": EventTable("observation", "observation_date", "observation_concept_id",
                              "observation_id", date_is_text=True),
    "measurement": EventTable("measurement", "measurement_date", "measurement_concept_id",
                              "measurement_id"),
    "procedure_occurrence": EventTable("procedure_occurrence", "procedure_date",
                                       "procedure_concept_id", "procedure_occurrence_id"),
    "drug_exposure": EventTable("drug_exposure", "drug_exposure_start_date", "drug_concept_id",
                                "drug_exposure_id"),
    "death": EventTable("death", "death_date", "cause_concept_id", None),
}

EVENT_TABLES = ("visit_occurrence", "condition_occurrence", "observation_period", "observation",
                "measurement", "procedure_occurrence", "drug_exposure")


@dataclass(frozen=True)
class TableSpec:
    """The measures taken over one table, all in one aggregate.

    `source` says how to read a table outside the OMOP layout, or one by another key column.
    """

    table: str
    measures: tuple
    source: EventTable | None = None

    @property
    def descriptor(self) -> EventTable:
        if self.source is None and self.table not in OMOP_TABLES:
            raise ValueError("unknown table %r (known: %s)" % (self.table, ", ".join(OMOP_TABLES)))
        return self.source or OMOP_TABLES[self.table]

    @property
    def categories(self) -> tuple:
        return tuple(dict.fromkeys(m.category for m in self.measures if m.category is not None))

    @property
    def columns(self) -> tuple:
        return tuple(dict.fromkeys(c for m in self.measures for c in m.columns))


@dataclass(frozen=True)
class FeatureSpec:
    """A whole feature job: table specs, windows and whether time lags are appended.

    A category that no concept set defines stops the job, or with `skip_unknown` only leaves out
    the measures that name it, with a warning.
    """

    tables: tuple
    windows: tuple = DEFAULT_WINDOWS
    with_time_lags: bool = False
    label_early: tuple = (0, 180)
    label_late: tuple = (180, 1000)
    skip_unknown: bool = False

    @property
    def categories(self) -> tuple:
        return tuple(dict.fromkeys(c for t in self.tables for c in t.categories))

    def with_known(self, names) -> FeatureSpec:
        """The spec without measures of categories other than `names`."""
        for c in self.categories:
            if c not in names:
                warnings.warn("no concept set defines category %r; its columns are left out" % c)
        return replace(self, tables=tuple(
            replace(t, measures=tuple(m for m in t.measures if m.category is None or m.category in names))
            for t in self.tables))


def spec_from_dicts(tables: list, windows: list | None = None, with_time_lags: bool = False) -> FeatureSpec:
    """A spec from plain dicts: {"table", "measures": [...]} and {"label", "after", "through"}."""
    return FeatureSpec(
        tuple(TableSpec(t["table"], tuple(measures.from_dict(m) for m in t["measures"])) for t in tables),
        DEFAULT_WINDOWS if windows is None else tuple(TimeWindow(**w) for w in windows),
        with_time_lags)


@dataclass(frozen=True)
class Vocabulary:
    """Category names of the concept-set vocabulary the default spec refers to."""

    condition_groups: tuple
    drug_classes: tuple
    inpatient: str = "Inpatient"
    outpatient: str = "Outpatient"
    observation_flags: tuple = ()
    measurement_flags: tuple = ()
    procedure_flags: tuple = ()


# Category names of the shipped concept-set vocabulary: 31 comorbidity groups, 6 drug classes,
# and the subsets flagged on observations, measurements and procedures.
DEFAULT_VOCABULARY = Vocabulary(
    condition_groups=(
        "Heart Pump Weakness", "Irregular Heart Rhythm", "Valve Disorder", "Lung Vessel Disorder",
        "Peripheral Artery Disorder", "High Blood Pressure", "High Blood Pressure, Complicated",
        "Paralysis", "Nerve Disorders/Other", "Chronic Lung Disease", "Diabetes (plain)",
        "Diabetes (with organ damage)", "Low Thyroid", "Kidney Failure", "Liver Disease",
        "Peptic Ulcer (no bleeding)", "HIV/AIDS", "Lymphoma", "Spread Cancer", "Solid Tumour",
        "Joint & Tissue Disease", "Clotting Disorder", "Obesity", "Weight Loss",
        "Fluid + Salt Disorders", "Blood-Loss Anaemia", "Nutritional Anaemia", "Alcohol Misuse",
        "Drug Misuse", "Psychoses", "Depresion",
    ),
    drug_classes=("Rhythm Drug", "Tumour Drug", "Insulin-like", "Inhaler",
                  "Antipsychotic Drug", "Blood Thinner"),
    observation_flags=("Irregular Heart Rhythm", "Valve Disorder", "Peripheral Artery Disorder",
                       "Diabetes (plain)", "Kidney Failure", "Liver Disease"),
    measurement_flags=("Diabetes (plain)", "Diabetes (with organ damage)", "HIV/AIDS", "Obesity",
                       "Weight Loss"),
    procedure_flags=("Kidney Failure", "Alcohol Misuse"),
)


def default_spec(vocab: Vocabulary = DEFAULT_VOCABULARY, windows: tuple = DEFAULT_WINDOWS,
                 with_time_lags: bool = False) -> FeatureSpec:
    """The default job: base features for seven tables plus category counts and flags.

    Base is duration, count and distinct count of the main concept. Visits, conditions and
    procedures also count inpatient and outpatient rows; conditions flag every comorbidity group,
    drugs every drug class and sum their quantity.
    """

    def base(concept):
        return (measures.days_since_first(), measures.rows(), measures.distinct(concept))

    def flags(column, cats):
        return tuple(measures.any_in(column, c) for c in cats)

    def io(column):
        return tuple(measures.rows_in(column, c) for c in (vocab.outpatient, vocab.inpatient))

    tables = (
        TableSpec("visit_occurrence", base("visit_concept_id") + (measures.distinct("care_site_id"),)
                  + io("visit_concept_id")),
        TableSpec("condition_occurrence", base("condition_concept_id") + io("condition_type_concept_id")
                  + flags("condition_concept_id", vocab.condition_groups)),
        TableSpec("observation_period", base("period_type_concept_id")),
        TableSpec("observation", base("observation_concept_id")
                  + flags("observation_concept_id", vocab.observation_flags)),
        TableSpec("measurement", base("measurement_concept_id")
                  + flags("measurement_concept_id", vocab.measurement_flags)),
        TableSpec("procedure_occurrence", base("procedure_concept_id") + io("procedure_type_concept_id")
                  + flags("procedure_concept_id", vocab.procedure_flags)),
        TableSpec("drug_exposure", base("drug_concept_id") + (measures.total("quantity"),)
                  + flags("drug_concept_id", vocab.drug_classes)),
    )
    return FeatureSpec(tables, windows, with_time_lags, skip_unknown=True)
