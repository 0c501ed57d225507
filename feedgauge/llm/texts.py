"""Word counting and splitting helpers for Spark columns and for Arrow arrays inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from feedgauge.functions.columns import ColumnOrName
from feedgauge.llm.arrays import split_by_weight, lengths_to_offsets

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Tasks process about this much text at a time, which bounds the size of their arrays.
CHUNK_BYTES = 2 * 2**20

# Per-row overhead added to the text size, so that a chunk's row count is also bounded.
_ROW_BYTES = 64


def word_count(text: ColumnOrName) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with at most ``max_bytes`` of ``text``, or one oversized row."""
    for batch in batches:
        for start, end in split_by_weight(
            byte_lengths(batch["text"]) + _ROW_BYTES, max_bytes
        ):
            yield batch.slice(start, end - start)
            # Workers are reused across operators; Arrow and NumPy would each retain peak memory.
            pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


def to_raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and n + 1 offsets. ``texts`` must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_raw_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a ``data`` buffer and byte ``offsets``."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(offsets)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words and the word count of each text (0 for null)."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    is_word = byte_lengths(words) > 0
    if is_word.all():
        return words, np.diff(word_lists.offsets.to_numpy()).astype(np.int64)
    return words.filter(is_word), np.diff(
        lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()]
    )
