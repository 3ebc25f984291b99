"""Build a slowly changing dimension (SCD) from a history table, with an SCD type per column.

The history table retains every value. SCD rules are applied at read time, so analysts can change
them without reloading any data.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starkeep.functions.clock import (
    MAX_EXPIRATION_DATE,
    timestamp_literal_sql,
    max_expiration_to_null,
)
from starkeep.model.dimension import (
    DELETED_FLAG,
    EFFECTIVE_DATE,
    EXPIRATION_DATE,
    SURROGATE_KEY,
    VERSION_ORDER,
    ScdType,
)
from starkeep.operators.grouping import aggregate_by_key


def _version_struct_sql(
    scd_type: ScdType, columns: Sequence[str], as_of: datetime | None
) -> str:
    """Return SQL that selects one version's columns as a struct, so its nulls are not skipped."""
    values_sql, order_sql = (
        f"struct({', '.join(names)})" for names in (columns, VERSION_ORDER)
    )
    if scd_type == ScdType.ORIGINAL:
        return f"min_by({values_sql}, {order_sql})"
    if scd_type == ScdType.LATEST:
        return f"max_by({values_sql}, {order_sql})"
    if as_of is None:
        raise ValueError(f"the fixed rule for {', '.join(columns)} needs an instant")
    is_effective_sql = (
        f"{timestamp_literal_sql(as_of)} BETWEEN {EFFECTIVE_DATE} AND {EXPIRATION_DATE}"
    )
    return f"max_by({values_sql}, if({is_effective_sql}, {SURROGATE_KEY}, NULL))"


def _entity_aggregates(
    rules: Mapping[str, ScdType], as_of: datetime | None
) -> dict[str, str]:
    """Return SQL aggregates by alias: a struct per non-historical SCD type, and the deleted flag."""
    columns_by_type: dict[ScdType, list[str]] = {}
    for column, scd_type in rules.items():
        if scd_type != ScdType.HISTORICAL:
            columns_by_type.setdefault(ScdType(scd_type), []).append(f"`{column}`")
    aggregates = {
        scd_type.name: _version_struct_sql(scd_type, names, as_of)
        for scd_type, names in columns_by_type.items()
    }
    return aggregates | {
        DELETED_FLAG: f"max({EXPIRATION_DATE}) <> {timestamp_literal_sql(MAX_EXPIRATION_DATE)}"
    }


def resolve_entity_values(
    history: DataFrame,
    key: str,
    rules: Mapping[str, ScdType],
    as_of: datetime | None = None,
) -> DataFrame:
    """Return one row per entity with the values applied to all its versions and its deleted flag.

    An entity is deleted if its latest expiration date is not ``MAX_EXPIRATION_DATE``.
    """
    aggregates = _entity_aggregates(rules, as_of)
    entities = aggregate_by_key(
        history, [key], *(expr(sql).alias(name) for name, sql in aggregates.items())
    )
    return entities.select(
        key, *(name if name == DELETED_FLAG else f"{name}.*" for name in aggregates)
    )


def get_latest_values(history: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return one row per entity with the given columns from its latest version."""
    return resolve_entity_values(
        history, key, dict.fromkeys(columns, ScdType.LATEST)
    ).drop(DELETED_FLAG)


def apply_scd_rules(
    history: DataFrame,
    key: str,
    rules: Mapping[str, ScdType],
    as_of: datetime | None = None,
) -> DataFrame:
    """Apply the per-column SCD rules to every history row and add a deleted flag.

    ``ScdType.FIXED`` columns take their value at ``as_of``, or null if no version was in effect.
    """
    if unknown_columns := sorted(set(rules) - set(history.columns)):
        raise ValueError(f"rules for unknown columns: {', '.join(unknown_columns)}")
    entity_values = resolve_entity_values(history, key, rules, as_of)
    version_values = history.drop(
        *(name for name in entity_values.columns if name != key)
    )
    return version_values.join(entity_values, key).select(
        *history.columns, DELETED_FLAG
    )


def nullify_open_end(versions: DataFrame) -> DataFrame:
    """Replace the ``MAX_EXPIRATION_DATE`` sentinel with null in history or dimension rows."""
    return versions.withColumn(EXPIRATION_DATE, max_expiration_to_null(EXPIRATION_DATE))


def build_dimension_view_sql(
    history_table: str, columns: Sequence[str], key: str, rules: Mapping[str, ScdType]
) -> str:
    """Return view SQL equivalent to ``apply_scd_rules`` followed by ``nullify_open_end``."""
    aggregates_sql = ", ".join(
        f"{sql} AS {name}" for name, sql in _entity_aggregates(rules, None).items()
    )
    column_exprs = {
        name: f"{ScdType(scd_type).name}.`{name}`"
        for name, scd_type in rules.items()
        if scd_type != ScdType.HISTORICAL
    }
    column_exprs[EXPIRATION_DATE] = (
        f"nullif({EXPIRATION_DATE}, {timestamp_literal_sql(MAX_EXPIRATION_DATE)})"
    )
    select_list = ", ".join(
        f"{column_exprs.get(name, name)} AS `{name}`"
        for name in (*columns, DELETED_FLAG)
    )
    entities_sql = f"SELECT {key}, {aggregates_sql} FROM {history_table} GROUP BY {key}, hash({key})"
    return (
        f"SELECT {select_list} FROM {history_table} JOIN ({entities_sql}) USING ({key})"
    )
