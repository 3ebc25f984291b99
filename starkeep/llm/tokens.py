"""Text tokenization with a word-level cache, so each distinct word is tokenized only once.

Operators exchange a text's token ids as a single binary value of little-endian 32-bit integers.
"""

import os
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from starkeep.llm.execution import Batches, slice_batches
from starkeep.llm.ragged import Ragged, lengths_to_offsets

TOKEN_ID_DTYPE = np.dtype("<u4")

WordEncoder = Callable[[Sequence[str]], Ragged]

# Limits on each worker's word cache, which uses a few tens of megabytes.
REMEMBERED_WORDS = 800_000
WORD_CACHE_BYTES = 1 << 24
# Batch sizes: bytes of text per cache lookup, and uncached words per tokenizer call.
LOOKUP_BYTES = 1 << 23
WORDS_PER_CALL = 256

_PROBE_TEXT = "It's  a Test,\n\nwith 12 words\t été   x\ny "


def get_tokenizer_path(name: str) -> str:
    """Return the path of a file in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words with leading whitespace; return the words and per-text offsets.

    Whitespace starts a new word only after a character that is not whitespace in any Unicode
    version: printable ASCII, or U+00C0 to U+07FF. A comma or period after a-z also starts a word.
    """
    data = Ragged.from_binary(texts)
    padded = np.concatenate([np.zeros(2, np.uint8), data.values])
    curr = data.values
    prev = padded[1:-1]
    lead_byte = padded[:-2]
    after_non_space = ((prev > 0x20) & (prev < 0x7F)) | (
        (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
    )
    space_splits = ((curr == ord(" ")) | (curr == ord("\n"))) & after_non_space
    punct_splits = (
        ((curr == ord(",")) | (curr == ord(".")))
        & (prev >= ord("a"))
        & (prev <= ord("z"))
    )
    is_boundary = np.append(space_splits | punct_splits, True)
    is_boundary[data.offsets] = True
    starts = np.flatnonzero(is_boundary)
    words = Ragged(data.values, starts).to_binary().view(pa.large_string())
    return words, np.searchsorted(starts, data.offsets)


class TextEncoder:
    """Encodes texts word by word, caching each new word's token ids until the cache is full."""

    def __init__(self, encode_words: WordEncoder):
        self._encode_words = encode_words
        self._words = pa.array([], pa.large_string())
        self._ids = Ragged.from_rows([], TOKEN_ID_DTYPE)

    def _look_up(self, words: pa.Array) -> tuple[Ragged, np.ndarray]:
        """Return the token ids of all distinct words, and each input word's index into them."""
        num_cached = len(self._words)
        dict_array = pa.concat_arrays([self._words, words]).dictionary_encode()
        new_words = dict_array.dictionary[num_cached:].to_numpy(zero_copy_only=False)
        encoded = map(self._encode_words, batched(new_words, WORDS_PER_CALL))
        ids = Ragged.concatenate([self._ids, *encoded])
        end_offsets = Ragged.from_binary(dict_array.dictionary).offsets[1:]
        cache_size = min(
            REMEMBERED_WORDS, int(np.searchsorted(end_offsets, WORD_CACHE_BYTES))
        )
        self._words, self._ids = dict_array.dictionary[:cache_size], ids.head(
            cache_size
        )
        return ids, dict_array.indices.to_numpy()[num_cached:]

    def encode(self, batches: Batches) -> Iterator[tuple[pa.RecordBatch, Ragged]]:
        """Yield small record batches, each with the token ids of its ``text`` column."""
        for batch in slice_batches(batches, "text", LOOKUP_BYTES):
            words, offsets = pretokenize(batch["text"])
            ids, word_indices = self._look_up(words)
            for sub_batch in slice_batches([batch], "text"):
                bounds = offsets[: len(sub_batch) + 1]
                offsets = offsets[len(sub_batch) :]
                yield sub_batch, ids.take(word_indices[bounds[0] : bounds[-1]]).merged(
                    bounds - bounds[0]
                )


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a tokenizer from ``tokenizer.json`` contents, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def library_encoder(tokenizer_json: str) -> WordEncoder:
    """Return a word encoder backed by the ``tokenizers`` library."""
    tokenizer = load_tokenizer(tokenizer_json)

    def encode(words: Sequence[str]) -> Ragged:
        encoded = tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoded.word_ids, np.int64), minlength=len(words)
        )
        return Ragged(
            np.array(encoded.ids, TOKEN_ID_DTYPE), lengths_to_offsets(lengths)
        )

    return encode


@lru_cache(maxsize=1)
def worker_encoder(
    tokenizer_json: str, encoder_factory: Callable[[str], WordEncoder] = library_encoder
) -> TextEncoder:
    """Return this worker process's encoder, whose word cache is reused across tasks."""
    return TextEncoder(encoder_factory(tokenizer_json))


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a ``tokenizer.json`` file (a few megabytes) to the executors.

    Raises:
        ValueError: If the tokenizer does not encode words independently, for example because it
            adds a prefix space or has tokens that span multiple words.
    """
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    encode = library_encoder(tokenizer_json)
    words, _ = pretokenize(pa.array([_PROBE_TEXT]))
    if not np.array_equal(
        encode(words.to_pylist()).values, encode([_PROBE_TEXT]).values
    ):
        raise ValueError(f"the tokenizer in {path} does not encode a text word by word")
    return spark.sparkContext.broadcast(tokenizer_json)
