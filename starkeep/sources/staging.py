"""Staging area that stores extracts as Snappy Parquet, with one folder per entity and run."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starkeep.model.table import Table
from starkeep.sources.folders import Folder, validate_path_component
from starkeep.sources.readers import require_columns


def _read(spark: SparkSession, path: str, table: Table) -> DataFrame:
    return (
        spark.read.schema(table.schema)
        .option("recursiveFileLookup", True)
        .parquet(path)
    )


def read_staged(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Recursively read the staged files under ``path`` using the table's declared schema."""
    df = _read(spark, path, table)
    require_columns(df, table)
    return df


@dataclass(frozen=True)
class StagedExtract:
    """An extract staged by the current run and read back from its files."""

    rows: DataFrame
    folder: Folder

    def clear(self) -> None:
        """Delete the staged files once the run has loaded them."""
        self.folder.remove()


class StagingArea:
    """Stores extracts between reading the source and loading the warehouse.

    Staging reads the source exactly once per run, so all downstream steps and their task retries
    see the same snapshot even if the source changes.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Folder(spark, folder)

    def stage(self, df: DataFrame, table: Table, run_id: str) -> StagedExtract:
        """Write an extract. Retrying a run overwrites only that run's files."""
        folder = self.folder / table.name / f"run_id={validate_path_component(run_id)}"
        df.select(table.columns).write.parquet(
            folder.path, "overwrite", compression="snappy"
        )
        return StagedExtract(_read(self.spark, folder.path, table), folder)

    def pending(self) -> list[str]:
        """List the extracts that are still staged, as ``<entity>/<run folder>``."""
        return [
            f"{entity}/{run}"
            for entity in self.folder.names()
            for run in (self.folder / entity).names()
        ]
