"""A corpus that is tokenized once for jobs that pass over its ids several times."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkeep.llm.execution import (
    Batches,
    ColumnBatches,
    map_batches,
    slice_batches,
    store,
)
from starkeep.llm.inputs import get_document_texts
from starkeep.llm.ragged import Ragged
from starkeep.llm.tokens import (
    LOOKUP_BYTES,
    load_tokenizer,
    broadcast_tokenizer,
    worker_encoder,
)
from starkeep.llm.words import normalize_words

IdBatches = Iterator[tuple[pa.RecordBatch, Ragged]]


@dataclass(frozen=True)
class IdTable:
    """``doc_id``, ``n_tokens`` and ``ids``, which are below ``id_count`` and tightly packed."""

    rows: DataFrame
    id_count: int

    def where(self, condition: Column) -> "IdTable":
        return replace(self, rows=self.rows.where(condition))

    def map(self, task: Callable[..., ColumnBatches], schema: str, *args) -> DataFrame:
        """Like ``map_batches``, with each batch accompanied by its ids."""
        dtype = np.min_scalar_type(self.id_count - 1)

        def run(batches: Batches) -> ColumnBatches:
            parts = slice_batches(batches, "ids")
            return task(
                ((part, Ragged.from_binary(part["ids"], dtype)) for part in parts),
                *args
            )

        run.__name__ = task.__name__
        return map_batches(self.rows, run, schema)

    def total(self, task: Callable[..., np.ndarray], size: int, *args) -> np.ndarray:
        """The sum, by Spark, of the arrays of ``size`` that ``task`` makes of the partitions."""

        def cells(batches: IdBatches) -> ColumnBatches:
            values = task(batches, *args)
            filled = np.flatnonzero(values)
            yield filled, values[filled].astype(np.float64)

        cells.__name__ = task.__name__
        sums = (
            self.map(cells, "cell long, value double")
            .groupBy("cell")
            .agg(F.sum("value"))
        )
        filled, values = sums.toArrow().columns
        return np.bincount(filled.to_numpy(), values.to_numpy(), size)

    def counts(self) -> np.ndarray:
        """How often each id occurs."""
        return self.total(_count_ids, self.id_count, self.id_count).astype(np.int64)


def _count_ids(batches: IdBatches, id_count: int) -> np.ndarray:
    counts = (np.bincount(ids.values, minlength=id_count) for _, ids in batches)
    return sum(counts, np.zeros(id_count, np.int64))


def _tokenize(
    batches: Batches, tokenizer: Broadcast, end_id: int, dtype, plain: bool
) -> ColumnBatches:
    if plain:
        # Each text may grow by a space, and should still be looked up with the others.
        parts = slice_batches(batches, "text", LOOKUP_BYTES * 15 // 16)
        batches = (
            part.set_column(1, "text", normalize_words(part["text"])) for part in parts
        )
    for batch, ids in worker_encoder(tokenizer.value).encode(batches):
        ids = ids.holding(ids.values.astype(dtype)).ended_with(end_id)
        yield batch["doc_id"], ids.lengths, ids.to_binary()


def build_id_table(
    docs: DataFrame, tokenizer_path: str, end_id: int | None = None, plain: bool = False
) -> IdTable:
    """Store each document's ids followed by ``end_id``, by default an id that no text yields.

    With ``plain``, the ids are those of the text's ``plain_words``.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    greatest = max(load_tokenizer(tokenizer.value).get_vocab().values())
    end_id = greatest + 1 if end_id is None else end_id
    greatest = max(greatest, end_id)
    schema = "doc_id long, n_tokens long, ids binary"
    dtype = np.min_scalar_type(greatest)
    rows = map_batches(
        get_document_texts(docs), _tokenize, schema, tokenizer, end_id, dtype, plain
    )
    return IdTable(store(rows, "zstd"), greatest + 1)
