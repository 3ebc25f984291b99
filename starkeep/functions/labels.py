"""Expressions that build arrays of labels for the conditions a row satisfies."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, expr, when


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels whose condition is true, in input order."""
    labels = [when(condition, label) for label, condition in conditions.items()]
    return array_compact(array(*labels).cast("array<string>"))


def differing_fields(old_col: str, new_col: str, field_names: Iterable[str]) -> Column:
    """Return the sorted names of fields that differ between two structs (null-safe)."""
    return matching_labels(
        {
            name: expr(f"NOT (`{old_col}`.`{name}` <=> `{new_col}`.`{name}`)")
            for name in sorted(field_names)
        }
    )
