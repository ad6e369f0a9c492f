"""Classes for declaring a Data Vault model.

A *stage* adds keys and hashes to a typed feed. A *hub* lists the business keys of one entity, a
*link* relates entities, and a *satellite* stores the history of a parent key's attributes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from vaultloom.operators.frames import to_struct_type

AUDIT_COLUMNS = ("load_date", "record_source")


class ModelError(ValueError):
    """Raised when a model has an unresolved reference or a duplicate name."""


@dataclass(frozen=True)
class Stage:
    """Staging configuration for one feed.

    Attributes:
        schema: the feed's typed columns. Values are hashed using these types' string form.
        row_date: the column whose year determines which load a row belongs to. If the source has
            a `year` column that is not in `schema`, it is assumed to hold this year.
        entities: the business key column of each entity `x`, which yields `x_key` and `x_pk`.
        hashes: the ordered input columns of each link key and hashdiff.
        effective_from: the column to copy into `effective_from` as the business time, if any.
    """

    name: str
    schema: str
    row_date: str
    record_source: str
    entities: Mapping[str, str]
    hashes: Mapping[str, Sequence[str]] = field(default_factory=dict)
    effective_from: str | None = None

    @property
    def hash_inputs(self) -> dict[str, Sequence[str]]:
        """The input columns of every hash, hub keys first."""
        hub_keys = {
            f"{entity}_pk": (column,) for entity, column in self.entities.items()
        }
        return {**hub_keys, **self.hashes}

    @property
    def number_columns(self) -> list[str]:
        """The feed's integer and decimal columns."""
        exact_types = IntegralType | DecimalType
        return [
            c.name
            for c in to_struct_type(self.schema)
            if isinstance(c.dataType, exact_types)
        ]

    def sources_of(self, staged_columns: Iterable[str]) -> list[str]:
        """Return the feed columns that `staged_columns` derive from, ignoring audit columns."""
        lineage = {
            f"{entity}_key": (column,) for entity, column in self.entities.items()
        }
        lineage |= self.hash_inputs
        if self.effective_from:
            lineage["effective_from"] = (self.effective_from,)
        required_cols = {
            source
            for column in staged_columns
            for source in lineage.get(column, (column,))
        }
        return [
            column
            for column in to_struct_type(self.schema).names
            if column in required_cols
        ]

    def column_types(self) -> dict[str, DataType]:
        """Return the data type of each staged column, by name."""
        source_types = {
            column.name: column.dataType for column in to_struct_type(self.schema)
        }
        required_cols = [self.row_date, self.effective_from or self.row_date]
        required_cols += [
            column for inputs in self.hash_inputs.values() for column in inputs
        ]
        _require_known_names(
            required_cols, source_types, f"stage {self.name} names missing columns"
        )
        string_cols = [
            *(f"{entity}_key" for entity in self.entities),
            "record_source",
            *self.hash_inputs,
        ]
        derived_types = dict.fromkeys(string_cols, StringType()) | {
            "load_date": TimestampType()
        }
        if self.effective_from:
            derived_types["effective_from"] = source_types[self.effective_from]
        if conflicts := sorted(derived_types.keys() & source_types.keys()):
            raise ModelError(
                f"stage {self.name} would overwrite columns: {', '.join(conflicts)}"
            )
        return source_types | derived_types


@dataclass(frozen=True)
class Hub:
    """A table with one row per key of `entity`.

    Within a load, earlier `stages` take precedence for the business key's spelling. A null key
    never matches a stored row, so each load that contains one inserts a row for it, unless
    `unique_keys` is set.
    """

    table: str
    entity: str
    stages: Sequence[str]
    unique_keys: bool = False

    @property
    def key(self) -> str:
        return f"{self.entity}_pk"

    @property
    def business_key(self) -> str:
        return f"{self.entity}_key"

    @property
    def columns(self) -> list[str]:
        return [self.key, self.business_key, *AUDIT_COLUMNS]


@dataclass(frozen=True)
class Link:
    """A table with the distinct rows of the first load in which each `key` occurs.

    With `facts`, a key can therefore have many rows, and its facts from later loads are
    discarded. With `unique_keys`, every key has exactly one row, null keys are skipped, and a
    value equal to the null placeholder is treated as missing. The audit columns come last unless
    they are listed in `facts`.
    """

    table: str
    stage: str
    key: str
    entities: Sequence[str]
    facts: Sequence[str] = ()
    unique_keys: bool = False

    @property
    def stages(self) -> Sequence[str]:
        return (self.stage,)

    @property
    def columns(self) -> list[str]:
        hub_keys = (f"{entity}_pk" for entity in self.entities)
        return list(dict.fromkeys([self.key, *hub_keys, *self.facts, *AUDIT_COLUMNS]))


@dataclass(frozen=True)
class Satellite:
    """A table with the attribute history of a `parent` key.

    Each load inserts its distinct rows whose `hashdiff` is not current for any parent in that load.
    The hashdiff's inputs are declared on the stage and may differ from the stored `attributes`.
    """

    table: str
    stage: str
    parent: str
    hashdiff: str
    attributes: Sequence[str]
    related_keys: Sequence[str] = ()

    @property
    def stages(self) -> Sequence[str]:
        return (self.stage,)

    @property
    def key(self) -> str:
        return self.hashdiff

    @property
    def columns(self) -> list[str]:
        return [
            self.parent,
            *self.related_keys,
            self.hashdiff,
            *self.attributes,
            *AUDIT_COLUMNS,
        ]


VaultTable = Hub | Link | Satellite


@dataclass(frozen=True)
class VaultModel:
    """The stages and tables of one vault."""

    stages: Sequence[Stage]
    hubs: Sequence[Hub] = ()
    links: Sequence[Link] = ()
    satellites: Sequence[Satellite] = ()

    @property
    def layers(self) -> tuple[Sequence[VaultTable], ...]:
        """The tables grouped in load order, which preserves referential integrity."""
        return self.hubs, self.links, self.satellites

    @property
    def tables(self) -> dict[str, VaultTable]:
        return {table.table: table for layer in self.layers for table in layer}

    @property
    def stage_names(self) -> list[str]:
        return [stage.name for stage in self.stages]

    @property
    def keeps_only_keys(self) -> bool:
        """Whether no table stores facts or attributes."""
        return not self.satellites and not any(link.facts for link in self.links)

    def fed_by(self, stage_name: str) -> list[VaultTable]:
        """Return the tables loaded from the given stage."""
        return [table for table in self.tables.values() if stage_name in table.stages]

    def stage(self, name: str) -> Stage:
        """Return the stage with the given name."""
        _require_known_names([name], self.stage_names, "unknown stages")
        return self.stages[self.stage_names.index(name)]

    def only(self, *table_names: str) -> VaultModel:
        """Return a model with only the named tables and the stages they depend on."""
        _require_known_names(table_names, self.tables, "unknown tables")
        required_stages = {
            name for table in table_names for name in self.tables[table].stages
        }
        layers = (
            [table for table in layer if table.table in table_names]
            for layer in self.layers
        )
        return VaultModel(
            [stage for stage in self.stages if stage.name in required_stages], *layers
        )

    def used_columns(self, stage_name: str) -> list[str]:
        """Return the stage's source columns that at least one table depends on."""
        target_cols = (
            column for table in self.fed_by(stage_name) for column in table.columns
        )
        return self.stage(stage_name).sources_of(target_cols)

    def schema_of(self, table: VaultTable) -> StructType:
        """Return the schema of a vault table."""
        types = self.stage(table.stages[0]).column_types()
        return StructType([StructField(name, types[name]) for name in table.columns])

    def validate(self) -> None:
        """Raise `ModelError` if the model has duplicate names or unresolved references."""
        name_counts = Counter(table.table for layer in self.layers for table in layer)
        duplicates = [
            name
            for name, count in (name_counts | Counter(self.stage_names)).items()
            if count > 1
        ]
        if duplicates:
            raise ModelError(f"declared twice: {', '.join(duplicates)}")
        stage_schemas = {stage.name: stage.column_types() for stage in self.stages}
        for name, table in self.tables.items():
            _require_known_names(
                table.stages, stage_schemas, f"{name} names unknown stages"
            )
            for stage in table.stages:
                _require_known_names(
                    table.columns,
                    stage_schemas[stage],
                    f"{name} names columns missing in {stage}",
                )
                keys = (
                    [table.key, table.parent]
                    if isinstance(table, Satellite)
                    else [table.key]
                )
                _require_known_names(
                    keys,
                    self.stage(stage).hash_inputs,
                    f"{name} has keys that are no hashes",
                )

    def validate_sources(self, sources: Mapping[str, DataFrame]) -> None:
        """Raise `ModelError` unless each stage has a source with all its declared columns."""
        _require_known_names(self.stage_names, sources, "no source for stages")
        for stage in self.stages:
            declared_cols = to_struct_type(stage.schema).names
            _require_known_names(
                declared_cols,
                sources[stage.name].columns,
                f"source {stage.name} lacks columns",
            )


def _require_known_names(
    names: Iterable[str], known_names: Iterable[str], error_prefix: str
) -> None:
    missing = sorted(set(names) - set(known_names))
    if missing:
        raise ModelError(f"{error_prefix}: {', '.join(missing)}")
