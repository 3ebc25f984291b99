"""How the operators put Python to work on Spark and keep their intermediate tables."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextvars import copy_context
from functools import wraps
from itertools import pairwise
from pathlib import Path
from threading import Lock
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import starkeep
from starkeep.llm.ragged import lengths_to_offsets, run_offsets
from starkeep.session import changed_settings
from starkeep.sources.scratch import materialize, temporary_steps

Batches = Iterable[pa.RecordBatch]
# What a task yields: the columns of one batch after another, as Arrow or numpy arrays or lists.
ColumnBatches = Iterator[Sequence]

# The arrays made from this much text stay close to the processor's cache.
MAX_SLICE_BYTES = 1 << 20

_SHIP_PACKAGE_LOCK = Lock()


def ship_package(spark: SparkSession) -> None:
    """Let the executors import this package, whether or not it is installed there.

    The archive lies among the application's own files, which Spark serves for as long as it runs.
    """
    root = Path(starkeep.__file__).parent
    path = Path(SparkFiles.getRootDirectory(), "shipped", "starkeep-tasks.zip")
    with _SHIP_PACKAGE_LOCK:
        if root.is_dir() and not path.exists():
            path.parent.mkdir(exist_ok=True)
            with ZipFile(path, "w", strict_timestamps=False) as archive:
                for module in sorted(root.rglob("*.py")):
                    archive.write(module, module.relative_to(root.parent))
            spark.sparkContext.addPyFile(str(path))


def map_batches(
    frame: DataFrame, task: Callable[..., ColumnBatches], schema: str, *args
) -> DataFrame:
    """Run ``task(batches, *args)`` on each partition and give its columns the ``schema``."""
    ship_package(frame.sparkSession)
    fields = StructType.fromDDL(schema)
    arrow_fields = to_arrow_schema(fields)

    def run(batches: Batches) -> Batches:
        for columns in task((batch for batch in batches if batch.num_rows), *args):
            typed = zip(columns, arrow_fields.types, strict=True)
            yield pa.record_batch(
                [pa.array(*column) for column in typed], schema=arrow_fields
            )
        pa.default_memory_pool().release_unused()

    run.__name__ = task.__name__
    return frame.mapInArrow(run, fields)


def _slice_bounds(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Stretches of rows that weigh at most ``limit``; a heavier row stands alone."""
    first = 0
    while first < len(offsets) - 1:
        end = max(
            first + 1,
            int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1,
        )
        yield first, end
        first = end


def slice_batches(
    batches: Batches, column: str, limit: int = MAX_SLICE_BYTES
) -> Batches:
    """The same rows in batches with at most ``limit`` bytes in ``column``, or with one row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for first, end in _slice_bounds(lengths_to_offsets(sizes), limit):
            yield batch[first:end]


def align_batches_to_groups(
    batches: Batches, *keys: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows sorted by ``keys``, in batches that cut no group, each with its groups' offsets."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pa.concat_batches([rest, batch])
        offsets = run_offsets(*(rows[key].to_numpy() for key in keys))[:-1]
        rest = rows[offsets[-1] :]
        if offsets[-1]:
            yield rows[: offsets[-1]], offsets
    if rest is not None:
        yield rest, np.array([0, len(rest)])


def slice_grouped_batches(
    batches: Batches, keys: Sequence[str], column: str, limit: int = MAX_SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """``whole_groups`` with at most ``limit`` bytes in ``column``, or with one group."""
    for rows, offsets in align_batches_to_groups(batches, *keys):
        weights = lengths_to_offsets(pc.binary_length(rows[column]).to_numpy())[offsets]
        for first, end in _slice_bounds(weights, limit):
            yield rows[offsets[first] : offsets[end]], offsets[
                first : end + 1
            ] - offsets[first]


def iter_groups(batches: Batches, *keys: str) -> Batches:
    """Rows sorted by ``keys``, one group at a time."""
    for rows, offsets in align_batches_to_groups(batches, *keys):
        for first, end in pairwise(offsets):
            yield rows[first:end]


def repartition_and_sort(
    frame: DataFrame, keys: Sequence[str], *order: str
) -> DataFrame:
    """Put the rows of each group together and in order. The caller bounds the groups' size."""
    return frame.repartition(*keys).sortWithinPartitions(*keys, *order)


def ensure_min_partitions(scan: DataFrame) -> DataFrame:
    """Deal stored rows out evenly if their files give fewer tasks than there are cores."""
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return scan.repartition(cores) if scan.rdd.getNumPartitions() < cores else scan


def store(frame: DataFrame, compression: str = "snappy") -> DataFrame:
    """Write a frame to the shared folder, then free the shuffle files that it was made from."""
    settings = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        "spark.sql.parquet.compression.codec": compression,
    }
    with changed_settings(frame.sparkSession, settings):
        return materialize(frame)


def stored(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a job store its result and remove the other tables that it stored on the way."""

    @wraps(job)
    def run(*args, **kwargs) -> DataFrame:
        caller = copy_context()
        with temporary_steps():
            return caller.run(store, job(*args, **kwargs))

    return run
