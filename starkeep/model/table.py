"""Table definitions that combine Spark types with constraints Parquet cannot enforce."""

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
COUNT = LongType()
SMALLINT = ShortType()
FLAG = BooleanType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(19, 4)
MONEY_SUM = DecimalType(38, 4)
AMOUNT = DecimalType(38, 6)


@dataclass(frozen=True)
class Field:
    """A column definition.

    Attributes:
        max_length: Maximum length stored in the warehouse, in Unicode code points.
        required: Whether the column has a NOT NULL constraint.
        may_be_absent: Whether a source may omit the column, in which case it is read as null.
    """

    name: str
    data_type: DataType
    max_length: int | None = None
    required: bool = False
    may_be_absent: bool = False


@dataclass(frozen=True)
class Table:
    """A table definition with a name and ordered fields."""

    name: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def length_limits(self) -> dict[str, int]:
        return {
            field.name: field.max_length for field in self.fields if field.max_length
        }

    @property
    def schema(self) -> StructType:
        """The Spark read schema. All fields are nullable; NOT NULL is validated on the data."""
        return StructType(
            [StructField(field.name, field.data_type) for field in self.fields]
        )

    def renamed(self, name: str) -> "Table":
        """Return a copy of this table definition with a new name."""
        return replace(self, name=name)

    def pick(self, *names: str) -> tuple[Field, ...]:
        """Return the named fields in the order requested."""
        fields_by_name = {field.name: field for field in self.fields}
        return tuple(fields_by_name[name] for name in names)


def prefix_fields(prefix: str, fields: Iterable[Field]) -> tuple[Field, ...]:
    """Return copies of the fields with ``prefix`` prepended to each name."""
    return tuple(replace(field, name=prefix + field.name) for field in fields)
