"""Tokenize documents and split their token ids into pieces that fit a training sequence."""

import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from feedgauge.llm.arrays import lengths_to_run_ids, concat_ranges, lengths_to_offsets
from feedgauge.llm.frames import BROADCAST_BYTES
from feedgauge.llm.texts import (
    byte_lengths,
    from_raw_bytes,
    to_raw_bytes,
    split_words,
    iter_text_chunks,
)

ID_TYPE = np.dtype("<u4")

_MAX_CACHE_BYTES = 24 * 2**20
_ENCODE_BATCH_SIZE = 1024
_SPACING_PROBE = " It's  2 o'clock,\n\nnaïve\treader !! \u0301 (1 000)\r\n"
_TRAILING_PUNCTUATION = '!"#$%&)*,.:;?'


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word into two parts: its lowercased letters and its trailing punctuation.

    A word that does not fit this pattern is returned unchanged as the first part. So is a word whose
    last letter is outside Latin-1, since normalization may leave an accent that counts as punctuation.
    """
    stems = pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)
    ends_in_latin1 = pc.less_equal(pc.utf8_slice_codeunits(stems, -1), "ÿ")
    is_splittable = pc.and_(pc.utf8_is_alpha(stems), ends_in_latin1).to_numpy(
        zero_copy_only=False
    )
    data, offsets = to_raw_bytes(
        pc.if_else(is_splittable, pc.ascii_lower(words), words)
    )
    split_offsets = np.repeat(offsets, 2)[1:]
    split_offsets[1::2][is_splittable] = (offsets[:-1] + byte_lengths(stems))[
        is_splittable
    ]
    return from_raw_bytes(data, split_offsets).cast(pa.large_string())


class Encoder:
    """Batch text encoder with a word-level cache.

    A tokenizer that drops whitespace encodes each word independently. In that case only distinct
    words are tokenized, and the results are kept in a bounded cache between calls. If the tokenizer
    also ignores case and splits before punctuation, "Word," and "word" share a cache entry.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known_words = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.large_binary())
        text_ids, *word_ids = self._encode_each(
            [_SPACING_PROBE, *_SPACING_PROBE.split()]
        )
        self._drops_white_space = text_ids == b"".join(word_ids)
        punctuated_words = [
            stem + 2 * char
            for stem in ("Mr", "café", "ETC")
            for char in _TRAILING_PUNCTUATION
        ]
        part_ids = self._encode_each(
            _split_trailing_punctuation(pa.array(punctuated_words)).to_pylist()
        )
        self._splits_marks = b"".join(part_ids) == b"".join(
            self._encode_each(punctuated_words)
        )

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        return [
            np.array(encoding.ids, ID_TYPE).tobytes()
            for start in range(0, len(texts), _ENCODE_BATCH_SIZE)
            for encoding in self._tokenizer.encode_batch_fast(
                texts[start : start + _ENCODE_BATCH_SIZE], add_special_tokens=False
            )
        ]

    def _recall(self, texts: pa.Array) -> pa.Array:
        dict_encoded = pc.dictionary_encode(texts.cast(pa.large_string()))
        dict_indices = pc.index_in(self._known_words, dict_encoded.dictionary)
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[dict_indices.drop_null().to_numpy()] = np.flatnonzero(
            dict_indices.is_valid()
        )
        is_cache_miss = cache_indices < 0
        new_words = dict_encoded.dictionary.filter(is_cache_miss)
        new_ids = pa.array(self._encode_each(new_words.to_pylist()), pa.large_binary())
        cache_indices[is_cache_miss] = len(self._known_ids) + np.arange(len(new_ids))
        token_ids = pa.concat_arrays([self._known_ids, new_ids])
        if (
            token_ids.nbytes + self._known_words.nbytes + new_words.nbytes
            <= _MAX_CACHE_BYTES
        ):
            self._known_words = pa.concat_arrays([self._known_words, new_words])
            self._known_ids = token_ids
        return token_ids.take(cache_indices[dict_encoded.indices.to_numpy()])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        if not self._splits_marks:
            return self._recall(words)
        data, offsets = to_raw_bytes(self._recall(_split_trailing_punctuation(words)))
        return from_raw_bytes(data, offsets[::2])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and their n + 1 offsets."""
        if self._drops_white_space:
            words, word_counts = split_words(texts)
            dict_encoded = pc.dictionary_encode(words)
            data, offsets = to_raw_bytes(
                self._encode_words(dict_encoded.dictionary).take(dict_encoded.indices)
            )
            offsets = offsets[lengths_to_offsets(word_counts)]
        else:
            encoded = self._encode_each(texts.fill_null("").to_pylist())
            data, offsets = to_raw_bytes(pa.array(encoded, pa.large_binary()))
        return data.view(ID_TYPE), offsets // ID_TYPE.itemsize


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    return Encoder(definition)


def _split_token_ids(
    doc_ids: pa.Array, token_ids: np.ndarray, token_counts: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    piece_counts = -(-token_counts // max_tokens)
    doc_indices = lengths_to_run_ids(piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    lengths = np.minimum(
        token_counts[doc_indices] - piece_indices * max_tokens, max_tokens
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_tokens,
            "length": lengths,
            "ids": from_raw_bytes(
                token_ids, lengths_to_offsets(lengths) * ID_TYPE.itemsize
            ).cast(pa.binary()),
        }
    )


def tokenize_documents(
    documents_df: DataFrame, tokenizer_path: str, max_tokens: int, eos_id: int
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split documents that exceed ``max_tokens``.

    ``tokenizer_path`` points to a ``tokenizers`` JSON file on the driver. Each output row has the
    ``doc_id``, the zero-based ``piece`` index, the token offset in the document as ``start``, the
    ``length`` and the ``ids`` as little-endian uint32 values. A null or empty text yields one piece
    containing only ``eos_id``. Duplicate rows yield duplicate pieces, and a null ``doc_id`` stays
    null. Other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    if len(tokenizer_json) > BROADCAST_BYTES:
        raise ValueError(f"{tokenizer_path} is too large to send to every executor")
    tokenizer_broadcast = documents_df.sparkSession.sparkContext.broadcast(
        tokenizer_json
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            token_ids, offsets = _get_encoder(tokenizer_broadcast.value).encode(
                chunk["text"]
            )
            ids_with_eos = np.insert(token_ids, offsets[1:], eos_id)
            yield _split_token_ids(
                chunk["doc_id"], ids_with_eos, np.diff(offsets) + 1, max_tokens
            )

    return documents_df.selectExpr("bigint(doc_id) AS doc_id", "text").mapInArrow(
        encode_batches, "doc_id long, piece int, start long, length long, ids binary"
    )
