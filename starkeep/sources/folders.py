"""Folder operations on any file system Spark is configured for: HDFS, object store or local."""

import re
from functools import cached_property

from pyspark.sql import SparkSession

_SAFE_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")


def validate_path_component(name: str) -> str:
    """Validate and return a single path component, guarding against path traversal."""
    if not _SAFE_NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"{name!r} must be made of letters and digits, '_', '.' and '-'"
        )
    return name


class Folder:
    """A Hadoop path with the listing and marker file operations that the DataFrame API lacks."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def is_written(self) -> bool:
        """Return whether the folder has the ``_SUCCESS`` marker of a completed Spark write."""
        return (self / "_SUCCESS").exists()

    def names(self) -> list[str]:
        """List entry names in sorted order, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        entry_names = (
            entry.getPath().getName()
            for entry in self._system.listStatus(self._location)
        )
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def file_count(self) -> int:
        """Count the Parquet files in the folder, excluding subfolders."""
        return len(self._system.globStatus((self / "*.parquet")._location) or ())

    def write_note(self, name: str, text: str = "") -> None:
        """Write a small text file, creating the folder if needed."""
        stream = self._system.create((self / name)._location)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_note(self, name: str) -> str | None:
        """Read a small text file from the folder, or return None if it does not exist."""
        file_path = self / name
        if not file_path.exists():
            return None
        stream = self._system.open(file_path._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def parquet_columns(self) -> list[str]:
        """Read the column names from the footer of the Parquet file at this path."""
        reader = getattr(self.spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        footer = reader.readFooter(
            self.spark._jsc.hadoopConfiguration(), self._location
        )
        schema = footer.getFileMetaData().getSchema()
        return [schema.getFieldName(index) for index in range(schema.getFieldCount())]

    def remove(self) -> None:
        """Delete the folder recursively. Use only on folders written by the current job."""
        self._system.delete(self._location, True)
