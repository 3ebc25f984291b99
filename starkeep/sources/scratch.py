"""Scratch storage that is shared by all executors and survives executor loss."""

import atexit
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starkeep.errors import StarkeepError
from starkeep.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SCRATCH_FOLDERS: ContextVar[list[Folder]] = ContextVar("steps")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A new path inside the shared folder that ``spark.checkpoint.dir`` names."""
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise StarkeepError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="starkeep-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        spark.conf.set(CHECKPOINT_SETTING, root := temp_dir.name)
    return f"{root.rstrip('/')}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Truncate a DataFrame's lineage by writing it to the scratch folder and reading it back.

    Unlike a cached DataFrame, the Parquet copy survives executor loss, supports column pruning
    and gives the optimizer accurate size statistics. Counting it reads only the file footers.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, "step")
    df.write.parquet(path, compression=compression)
    _SCRATCH_FOLDERS.get([]).append(Folder(spark, path))
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_steps() -> Iterator[None]:
    """On exit, delete the data materialized within the block or decorated job.

    Use only for jobs that persist their results. Otherwise the files must be kept, because a
    returned DataFrame is evaluated lazily.
    """
    folders: list[Folder] = []
    token = _SCRATCH_FOLDERS.set(folders)
    try:
        yield
    finally:
        _SCRATCH_FOLDERS.reset(token)
        for folder in folders:
            folder.remove()


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType
) -> DataFrame:
    """Create a small config or metadata DataFrame via Arrow, so scans need no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
