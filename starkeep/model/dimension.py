"""Dimension metadata used by the loaders, such as for the customer and product dimensions."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from enum import IntEnum
from typing import TYPE_CHECKING, NamedTuple

from pyspark.sql import DataFrame

from starkeep.model.source import Lineage
from starkeep.model.table import FLAG, ID, TEXT, TIMESTAMP, Field, Table

if TYPE_CHECKING:
    from starkeep.sources.readers import Source

SURROGATE_KEY = "surrogate_key"
EFFECTIVE_DATE = "row_effective_date"
EXPIRATION_DATE = "row_expiration_date"
CURRENT_FLAG = "row_current_flag"
DELETED_FLAG = "row_deleted_flag"

# Sort order for an entity's versions; the surrogate key breaks ties.
VERSION_ORDER = (EFFECTIVE_DATE, SURROGATE_KEY)

# Change tracking columns that precede the entity's current values in a change extract.
CHANGE_METADATA_FIELDS = (
    Field("ct_current_version", ID, required=True),
    Field("extraction_time", TIMESTAMP, required=True),
    Field("ct_key", ID, required=True),
    Field("ct_operation", TEXT, 1, required=True),
    Field("ct_insertion_time", TIMESTAMP),
    Field("ct_last_mod_time", TIMESTAMP),
)


class ScdType(IntEnum):
    """Slowly changing dimension (SCD) type, which determines the value a column exposes."""

    ORIGINAL = 0
    LATEST = 1
    HISTORICAL = 2
    FIXED = 3


class Dependency(NamedTuple):
    """Source ``rows`` that entities depend on, directly or via a shared key mapped by ``users``."""

    rows: DataFrame
    users: DataFrame | None


@dataclass(frozen=True, eq=False)
class Dimension:
    """Definition of a dimension: its attributes, source tables and SCD rules.

    Attributes:
        name: Base name for the dimension's tables and job, and the name of its primary source
            table in the change log.
        own_table: The primary source table, with one row per entity.
        fields: Fields of the denormalized entity, starting with the business key.
        rules: SCD type per column. Unlisted columns default to historical (type 2).
        entity: Builds the current denormalized entity rows from a source, optionally restricted
            to a DataFrame of keys.
        dependencies: Returns the rows of related source tables that each entity depends on.
        related_tables: Names of the related source tables in the change log.
        lineage: Columns used from the primary source table, keyed by the dimension's view name.
        start_column: Column that supplies the effective date in the initial load. If unset, the
            minimum date is used.
    """

    name: str
    own_table: Table
    fields: tuple[Field, ...]
    rules: Mapping[str, ScdType]
    entity: Callable[..., DataFrame]
    dependencies: Callable[[Source], list[Dependency]]
    related_tables: tuple[str, ...]
    lineage: Lineage
    start_column: str | None = None

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def attributes(self) -> list[str]:
        return [field.name for field in self.fields[1:]]

    @property
    def historical_attributes(self) -> list[str]:
        """The SCD type 2 attributes, which keep a separate value for each version."""
        non_historical = {
            name
            for name, scd_type in self.rules.items()
            if scd_type != ScdType.HISTORICAL
        }
        return [name for name in self.attributes if name not in non_historical]

    @property
    def job(self) -> str:
        return f"{self.name}_sync"

    @property
    def view(self) -> str:
        return f"dim_{self.name}"

    @property
    def tracked_tables(self) -> tuple[str, ...]:
        return (self.name, *self.related_tables)

    @property
    def entity_table(self) -> Table:
        return Table(f"{self.name}_entity", self.fields)

    @property
    def extract_table(self) -> Table:
        return Table(f"{self.name}_extract", (*CHANGE_METADATA_FIELDS, *self.fields))

    @property
    def set_aside_table(self) -> Table:
        return Table(
            f"{self.name}_set_aside",
            (*self.extract_table.fields, Field("reason", TEXT)),
        )

    @property
    def journal_table(self) -> Table:
        return Table(
            f"{self.name}_journal",
            (Field(SURROGATE_KEY, ID), *self.extract_table.fields),
        )

    @property
    def history_table(self) -> Table:
        return Table(
            f"{self.name}_history",
            (
                Field(SURROGATE_KEY, ID, required=True),
                *self.fields,
                Field(EFFECTIVE_DATE, TIMESTAMP, required=True),
                Field(EXPIRATION_DATE, TIMESTAMP, required=True),
                Field(CURRENT_FLAG, FLAG, required=True),
            ),
        )
