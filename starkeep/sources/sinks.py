"""Sinks that are written with a full overwrite."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starkeep.errors import NotInitializedError
from starkeep.model.table import Table
from starkeep.operators.conform import cast_to_schema
from starkeep.session import run_concurrently
from starkeep.sources.folders import Folder
from starkeep.sources.readers import ParquetSource, Source

_VERSION_PREFIX = "edition-"
_COMMIT_MARKER = "_COMPLETE"
_FULL_VERSION = "whole"


class PublishedVersion(ParquetSource):
    """A committed version. Missing tables fall back to the latest earlier version that has them."""

    def __init__(self, folder: Folder, previous_versions: Sequence[Folder]):
        super().__init__(folder.spark, folder.path)
        self._earlier = previous_versions

    def path(self, name: str) -> str:
        for version in (self.folder, *self._earlier):
            marker = version.read_note(_COMMIT_MARKER)
            path = ParquetSource(self.spark, version.path).path(name)
            if marker == _FULL_VERSION or (
                marker is not None and Folder(self.spark, path).exists()
            ):
                return path
        return super().path(name)


class VersionedTableStore:
    """A folder of tables that are overwritten atomically. Supports one writer at a time.

    Each write creates a new numbered version and commits it with a marker file. Readers use the
    latest committed version, so they never see a partial write, a failed write leaves the
    previous data intact, and a job can read the tables it is overwriting. Tables that are not
    part of a version keep their previous contents.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Folder(spark, folder)

    def _editions(self) -> list[str]:
        return [
            name for name in self.folder.names() if name.startswith(_VERSION_PREFIX)
        ]

    def latest(self) -> ParquetSource | None:
        """Return the latest committed version, or None if nothing has been committed."""
        versions = [self.folder / name for name in reversed(self._editions())]
        for index, version in enumerate(versions):
            if (version / _COMMIT_MARKER).exists():
                return PublishedVersion(version, versions[index + 1 :])
        return None

    def draft(self) -> ParquetSource:
        """Return the location of the next version. Readers ignore it until it is committed."""
        version_numbers = [
            int(name.removeprefix(_VERSION_PREFIX)) for name in self._editions()
        ]
        next_version = (
            self.folder / f"{_VERSION_PREFIX}{max(version_numbers, default=0) + 1:08d}"
        )
        return ParquetSource(self.spark, next_version.path)

    def release(self, draft: ParquetSource, whole: bool = False) -> ParquetSource:
        """Commit a draft atomically. With ``whole``, it supersedes all tables of earlier versions."""
        draft.folder.write_note(_COMMIT_MARKER, _FULL_VERSION if whole else "")
        return self.latest()

    def publish(self, dfs_by_table: Mapping[Table, DataFrame]) -> ParquetSource:
        """Write the tables as a new version, matching columns by name, and return it."""
        draft = self.draft()
        write_tasks = [
            partial(cast_to_schema(df, table).write.parquet, draft.path(table.name))
            for table, df in dfs_by_table.items()
        ]
        run_concurrently(self.spark, *write_tasks)
        return self.release(draft)


class Target(ABC):
    """The destination table of a copy."""

    @abstractmethod
    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, even if it is empty, matching columns by name."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table."""


class FolderTarget(Target):
    """A Parquet table backed by its own ``VersionedTableStore``."""

    def __init__(self, spark: SparkSession, folder: str, table: Table):
        self.publication = VersionedTableStore(spark, folder)
        self.table = table

    def replace(self, df: DataFrame) -> None:
        self.publication.publish({self.table: df})

    def read(self) -> DataFrame:
        version = self.publication.latest()
        if version is None:
            raise NotInitializedError(f"{self.table.name} has not been written yet")
        return version.read(self.table)


class JdbcTarget(Target):
    """A JDBC table. Overwrites truncate it rather than drop it, preserving indexes and grants."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        table: Table,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.table = table
        self._options = {
            "url": url,
            "dbtable": table.name,
            "preferTimestampNTZ": "true",
        }
        self._options.update(options or {})

    def _write(self, df: DataFrame, mode: str) -> None:
        writer = cast_to_schema(df, self.table).write.format("jdbc")
        writer.options(**self._options, truncate="true").mode(mode).save()

    def replace(self, df: DataFrame) -> None:
        self._write(df, "overwrite")

    def append(self, df: DataFrame) -> None:
        """Append rows to the table, matching columns by name."""
        self._write(df, "append")

    def read(self) -> DataFrame:
        df = self.spark.read.format("jdbc").options(**self._options).load()
        return cast_to_schema(df, self.table)


def copy_query(
    source: Source, sql: str, parameters: Mapping[str, object], target: Target
) -> None:
    """Overwrite ``target`` with the result of a query; see ``Source.query``."""
    target.replace(source.query(sql, parameters))
