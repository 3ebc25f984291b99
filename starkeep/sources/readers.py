"""Readers for operational tables. Every job reads through a ``Source``."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from datetime import datetime
from string import Formatter
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from starkeep.errors import SchemaMismatchError
from starkeep.functions.clock import timestamp_literal
from starkeep.model.table import ID, Table
from starkeep.operators.conform import cast_to_schema
from starkeep.sources.folders import Folder, validate_path_component


def require_columns(df: DataFrame, table: Table) -> None:
    """Raise if the Parquet files lack a required column, which Spark would silently read as null.

    Only the footers of the first and last file by name are checked, so no Spark job is triggered.
    """
    files = sorted(df.inputFiles())
    for file in {*files[:1], *files[-1:]}:
        file_columns = set(
            map(str.lower, Folder(df.sparkSession, unquote(file)).parquet_columns())
        )
        required_columns = (
            field.name for field in table.fields if not field.may_be_absent
        )
        if missing := [
            name for name in required_columns if name.lower() not in file_columns
        ]:
            raise SchemaMismatchError(f"{file} has no column {', '.join(missing)}")


class Source(ABC):
    """A set of named tables."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def scan(self, name: str) -> DataFrame:
        """Read a table without enforcing a schema."""

    @abstractmethod
    def has(self, table: Table) -> bool:
        """Return whether an optional table exists."""

    def read(self, table: Table) -> DataFrame:
        """Read a table with its declared schema."""
        return cast_to_schema(self.scan(table.name), table)

    def replacing(self, overrides: Mapping[Table, DataFrame]) -> "Source":
        """Return a source that overrides some of this source's tables with the given DataFrames."""
        return DataFrameSource(self.spark, overrides, fallback=self)

    def query(
        self, sql: str, parameters: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Run Spark SQL that references tables as ``{table}`` and parameters as ``:name``.

        Parameters are bound as typed values, never interpolated into the SQL. They can be Python
        values or literal columns; a ``datetime`` is treated as wall-clock time.
        """
        table_names = {name for _, name, _, _ in Formatter().parse(sql) if name}
        bind_values = {
            name: timestamp_literal(value) if isinstance(value, datetime) else value
            for name, value in (parameters or {}).items()
        }
        return self.spark.sql(
            sql, args=bind_values, **{name: self.scan(name) for name in table_names}
        )


class ParquetSource(Source):
    """A source backed by a folder with one ``<name>.parquet`` file or subfolder per table."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark)
        self.folder = Folder(spark, folder)
        self._checked: set[Table] = set()

    def path(self, name: str) -> str:
        return (self.folder / f"{validate_path_component(name)}.parquet").path

    def scan(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def has(self, table: Table) -> bool:
        return Folder(self.spark, self.path(table.name)).exists()

    def read(self, table: Table) -> DataFrame:
        df = self.spark.read.schema(table.schema).parquet(self.path(table.name))
        if table not in self._checked:
            require_columns(df, table)
            self._checked.add(table)
        return df


class CatalogSource(Source):
    """A source backed by a database in the Spark catalog."""

    def __init__(self, spark: SparkSession, database: str):
        super().__init__(spark)
        self.database = database

    def scan(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{validate_path_component(name)}")

    def has(self, table: Table) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table.name}")


class JdbcSource(Source):
    """A source that reads a live database over JDBC.

    Args:
        tables: Maps each source table name to its SQL name in the database.
        connections: Number of id range partitions to read in parallel per table.
        options: Additional options for Spark's JDBC reader, such as credentials.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        tables: Mapping[str, str],
        connections: int = 8,
        options: Mapping[str, str] | None = None,
    ):
        super().__init__(spark)
        self.tables = tables
        self.connections = connections
        self._options = {"url": url, "preferTimestampNTZ": "true", "fetchsize": "10000"}
        self._options.update(options or {})

    def _load(self, **options: object) -> DataFrame:
        return self.spark.read.format("jdbc").options(**self._options, **options).load()

    def remote_query(self, sql: str) -> DataFrame:
        """Push a query down to the database. It must use the database's own SQL dialect."""
        return self._load(query=sql)

    def scan(self, name: str) -> DataFrame:
        return self._load(dbtable=self.tables[name])

    def has(self, table: Table) -> bool:
        return table.name in self.tables

    def read(self, table: Table) -> DataFrame:
        df = self._load(dbtable=self.tables[table.name], **self._id_ranges(table))
        return cast_to_schema(df, table)

    def _id_ranges(self, table: Table) -> dict[str, object]:
        """Return JDBC options that partition the read on the table's first column.

        The result is empty if that column is not an id or the table has no rows.
        """
        partition_field = table.fields[0]
        if partition_field.data_type != ID:
            return {}
        min_id, max_id = self.remote_query(
            f"SELECT MIN({partition_field.name}) AS low_id, MAX({partition_field.name}) AS high_id "
            f"FROM {self.tables[table.name]}"
        ).first()
        if min_id is None:
            return {}
        return {
            "partitionColumn": partition_field.name,
            "lowerBound": min_id,
            "upperBound": max_id + 1,
            "numPartitions": self.connections,
        }


class DataFrameSource(Source):
    """A source backed by DataFrames, with an optional fallback source for other tables."""

    def __init__(
        self,
        spark: SparkSession,
        dataframes: Mapping[Table, DataFrame],
        fallback: Source | None = None,
    ):
        super().__init__(spark)
        self._frames = {table.name: df for table, df in dataframes.items()}
        self._fallback = fallback

    def _passes_on(self, name: str) -> bool:
        return name not in self._frames and self._fallback is not None

    def scan(self, name: str) -> DataFrame:
        return (
            self._fallback.scan(name) if self._passes_on(name) else self._frames[name]
        )

    def has(self, table: Table) -> bool:
        if self._passes_on(table.name):
            return self._fallback.has(table)
        return table.name in self._frames

    def read(self, table: Table) -> DataFrame:
        return (
            self._fallback.read(table)
            if self._passes_on(table.name)
            else super().read(table)
        )
