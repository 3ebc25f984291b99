"""Temporary warehouses in the shared scratch folder, for running loads on a copy of the data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starkeep.model.dimension import Dimension
from starkeep.plans.dimensions.loads import adopt_history
from starkeep.session import run_concurrently
from starkeep.sources.readers import ParquetSource, Source
from starkeep.sources.scratch import scratch_folder
from starkeep.warehouse import Warehouse


def read_history(spark: SparkSession, folder: str, dimension: Dimension) -> DataFrame:
    """Read a dimension's history table from a folder of Parquet tables."""
    return ParquetSource(spark, folder).read(dimension.history_table)


def read_source_and_history(
    spark: SparkSession, folder: str, dimension: Dimension
) -> tuple[Source, DataFrame]:
    """Return the source and the dimension history stored in a folder."""
    return ParquetSource(spark, folder), read_history(spark, folder, dimension)


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the scratch folder."""
    return Warehouse(spark, scratch_folder(spark, "warehouse"))


def warehouse_with_histories(
    source: Source, *dimensions: Dimension, version: int | None = None
) -> Warehouse:
    """Create a scratch warehouse seeded with the dimension histories stored in the source."""
    warehouse = create_scratch_warehouse(source.spark)
    import_jobs = [
        partial(
            adopt_history,
            dimension,
            source.read(dimension.history_table),
            warehouse,
            version,
        )
        for dimension in dimensions
    ]
    run_concurrently(source.spark, *import_jobs)
    return warehouse
