"""Start file-source streaming queries and replay tables through them."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starkeep.model.table import Table
from starkeep.sources.readers import Source
from starkeep.sources.scratch import scratch_folder


def read_file_stream(
    spark: SparkSession, table: Table, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files in ``folder`` as a stream, using the table's declared schema."""
    reader = spark.readStream.schema(table.schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def start(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    checkpoint_location: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch, resuming from ``checkpoint_location``.

    With an ``interval`` such as "5 minutes" the query keeps running; otherwise it stops after
    processing the available data. An interrupted batch is replayed with the same batch ID.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_location)
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )


def batch_run_id(batch_df: DataFrame, batch_id: int) -> str:
    """Return a batch's run ID, which is stable across replays but changes with a new checkpoint."""
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    return f"stream-{query_id}-{batch_id}"


def replay(
    source: Source,
    table: Table,
    start_query: Callable[[DataFrame], StreamingQuery],
    num_chunks: int = 3,
) -> None:
    """Replay a full table through a streaming query in randomly split chunks.

    The query stops after each chunk and has to resume from its checkpoint.
    """
    input_folder = scratch_folder(source.spark, f"{table.name}-inbox")
    for index, chunk_df in enumerate(
        source.read(table).randomSplit([1.0] * num_chunks, seed=0)
    ):
        chunk_df.write.parquet(f"{input_folder}/delivery-{index}")
        start_query(
            read_file_stream(source.spark, table, input_folder)
        ).awaitTermination()
