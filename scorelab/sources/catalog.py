"""The feature catalog: the mart's schema contract and the role of each column."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from scorelab.defaults import COHORTS
from scorelab.errors import SchemaContractError
from scorelab.session import collect_bounded

MAX_COLUMNS = 10_000

# Mapping from warehouse type names to Spark types, followed by the legacy aliases of those names.
SPARK_TYPES = {
    "STRING": StringType(),
    "DATE": DateType(),
    "INT64": LongType(),
    "FLOAT64": DoubleType(),
    "BOOL": BooleanType(),
}
LEGACY_TYPE_NAMES = {"INTEGER": "INT64", "FLOAT": "FLOAT64", "BOOLEAN": "BOOL"}

MAX_OFFSET_MONTHS = 12


class ColumnSpec(NamedTuple):
    """Metadata for one mart column. ``offset_months`` is the maximum age of its value at the snapshot date."""

    column_name: str
    data_type: str
    column_role: str
    type_family: str
    source_system: str
    cohort: str = "both"
    offset_months: int = 0
    is_mutable: bool = False
    is_protected: bool = False


@dataclass(frozen=True)
class Catalog:
    """The mart's column specs, in the order defined by the schema contract."""

    columns: tuple[ColumnSpec, ...]

    def __post_init__(self) -> None:
        if not self.columns:
            raise SchemaContractError("the schema contract is empty")
        unknown_types = sorted(
            {spec.data_type for spec in self.columns} - SPARK_TYPES.keys()
        )
        if unknown_types:
            raise SchemaContractError(
                f"the schema contract names unknown types: {unknown_types}"
            )

    @classmethod
    def from_frame(cls, df: DataFrame) -> Catalog:
        """Build a catalog from a DataFrame with one row per column."""
        rows = collect_bounded(df, MAX_COLUMNS, "catalog columns")
        rows.sort(key=lambda row: row.ordinal_position)
        return cls(
            tuple(
                ColumnSpec(*(row[field] for field in ColumnSpec._fields))
                for row in rows
            )
        )

    def __getitem__(self, name: str) -> ColumnSpec:
        return {spec.column_name: spec for spec in self.columns}[name]

    @property
    def names(self) -> list[str]:
        return [spec.column_name for spec in self.columns]

    @property
    def schema(self) -> StructType:
        """The Spark schema, with each field's catalog entry attached as metadata."""
        return StructType(
            [
                StructField(
                    spec.column_name,
                    SPARK_TYPES[spec.data_type],
                    metadata=spec._asdict(),
                )
                for spec in self.columns
            ]
        )

    def features(self, cohort: str = "hybrid", **filters: object) -> list[str]:
        """Return a cohort's feature names, optionally filtered by attributes such as ``is_mutable=True``."""
        if cohort not in COHORTS:
            raise ValueError(f"unknown cohort {cohort!r}; expected one of {COHORTS}")
        return [
            spec.column_name
            for spec in self.columns
            if spec.column_role == "feature"
            and (cohort == "hybrid" or spec.cohort == "both")
            and all(getattr(spec, attr) == value for attr, value in filters.items())
        ]

    def check_names(self, names: Sequence[str]) -> None:
        """Raise unless ``names`` match the contract's columns exactly, ignoring order."""
        _raise_on_schema_violations(self._name_deviations(names))

    def check_schema(self, schema: StructType) -> None:
        """Raise on missing columns, extra columns or type mismatches, listing every violation."""
        expected_types = {field.name: field.dataType for field in self.schema}
        type_mismatches = [
            f"{field.name} is {field.dataType.simpleString()}, not {expected_types[field.name].simpleString()}"
            for field in schema
            if field.dataType != expected_types.get(field.name, field.dataType)
        ]
        _raise_on_schema_violations(
            {**self._name_deviations(schema.names), "retyped": type_mismatches}
        )

    def check_leakage(self) -> None:
        """Raise on features that leak data from after the snapshot date or are older than ``MAX_OFFSET_MONTHS``."""
        features = self.features()
        _raise_on_schema_violations(
            {
                "future": [name for name in features if self[name].offset_months < 0],
                "stale": [
                    name
                    for name in features
                    if self[name].offset_months > MAX_OFFSET_MONTHS
                ],
            }
        )

    def _name_deviations(self, names: Sequence[str]) -> dict[str, Iterable[str]]:
        return {
            "missing": set(self.names) - set(names),
            "extra": set(names) - set(self.names),
        }


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise if ``df`` is missing any of the named columns."""
    _raise_on_schema_violations({"missing": set(names) - set(df.columns)})


def _raise_on_schema_violations(violations: dict[str, Iterable[str]]) -> None:
    messages = [
        f"{kind} columns {sorted(names)}" for kind, names in violations.items() if names
    ]
    if messages:
        raise SchemaContractError("schema contract broken: " + "; ".join(messages))


# Survey answers are collected quarterly and can be influenced by the employer.
_SURVEY_COLUMN_ATTRS = {
    "source_system": "survey",
    "cohort": "hybrid_only",
    "offset_months": 3,
    "is_mutable": True,
}

# The schema contract that the models and reports depend on.
MART = Catalog(
    (
        ColumnSpec("employee_id", "STRING", "identifier", "string", "identifier"),
        ColumnSpec("snapshot_date", "DATE", "temporal_anchor", "date", "temporal"),
        ColumnSpec("tenure_months", "INT64", "feature", "numeric", "HRIS"),
        ColumnSpec(
            "performance_tier",
            "STRING",
            "feature",
            "categorical",
            "HRIS",
            offset_months=3,
            is_mutable=True,
        ),
        ColumnSpec(
            "compa_ratio", "FLOAT64", "feature", "numeric", "HRIS", is_mutable=True
        ),
        ColumnSpec("is_critical_role", "BOOL", "feature", "boolean", "HRIS"),
        ColumnSpec("successor_count", "INT64", "feature", "numeric", "HRIS"),
        ColumnSpec(
            "age_at_window_close",
            "INT64",
            "feature",
            "numeric",
            "HRIS",
            is_protected=True,
        ),
        ColumnSpec(
            "gender", "STRING", "feature", "categorical", "HRIS", is_protected=True
        ),
        ColumnSpec("enps", "INT64", "feature", "numeric", **_SURVEY_COLUMN_ATTRS),
        ColumnSpec(
            "engagement_score", "FLOAT64", "feature", "numeric", **_SURVEY_COLUMN_ATTRS
        ),
        ColumnSpec(
            "manager_relationship_score",
            "FLOAT64",
            "feature",
            "numeric",
            **_SURVEY_COLUMN_ATTRS,
        ),
        ColumnSpec("voluntary_exit_label", "BOOL", "label", "boolean", "label"),
    )
)
FEATURES = tuple(MART.features())
NUMERIC_FEATURES = tuple(MART.features(type_family="numeric"))
SURVEY_FEATURES = tuple(MART.features(source_system="survey"))
