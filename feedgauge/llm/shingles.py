"""Build word shingle sets and find the tokens that occur in more than one document.

A token is the 48-bit hash of a shingle. For two documents of 10,000 words, the chance that a hash
collision changes their overlap by one is about one in three million.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.llm.arrays import (
    find_equal_runs,
    lengths_to_run_ids,
    concat_ranges,
    splitmix64_finalize,
    lengths_to_offsets,
    to_list_array,
)
from feedgauge.llm.frames import get_partition_count
from feedgauge.llm.parcels import Records, BucketPartitioner
from feedgauge.llm.texts import split_words, iter_text_chunks

# Approximate number of tokens that a counting task holds in memory at once.
BUCKET_TOKENS = 1_200_000
# A token in more than this many documents of a chunk is frequent and is pre-aggregated there.
FREQUENT_TOKEN_THRESHOLD = 8

_TOKEN_BITS = np.uint64(48)
_ROW_BITS = np.uint64(16)
# Lehmer generator parameters; both Spark and NumPy can compute a step without overflow.
_MODULUS, _MULTIPLIER = 2**31 - 1, 1_583_458_089


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct tokens of each text in a chunk, concatenated, and the set sizes."""
    words, word_counts = split_words(pc.ascii_lower(texts))
    dict_encoded = pc.dictionary_encode(words.cast(pa.large_binary()))
    distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )

    # Pad short texts to one full shingle, which then cannot match a shingle with more words.
    offsets = lengths_to_offsets(np.maximum(word_counts, shingle_size))
    padded = np.zeros(offsets[-1] + shingle_size, np.uint64)
    padded[concat_ranges(offsets[:-1], word_counts)] = hashes[
        dict_encoded.indices.to_numpy()
    ]
    shingles = np.zeros(offsets[-1], np.uint64)
    for shift in range(shingle_size):
        shingles = splitmix64_finalize(shingles + padded[shift : shift + len(shingles)])

    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_size + 1, 1), 0
    )
    keys = lengths_to_run_ids(shingle_counts).astype(np.uint64) << _TOKEN_BITS
    keys = np.sort(
        keys | (shingles[concat_ranges(offsets[:-1], shingle_counts)] >> _ROW_BITS)
    )
    keys = keys[find_equal_runs(keys)[0]]
    sizes = np.bincount((keys >> _TOKEN_BITS).view(np.int64), minlength=len(texts))
    return ((keys << _ROW_BITS) >> _ROW_BITS).view(np.int64), sizes


def fingerprint_sets(texts_df: DataFrame, shingle_size: int) -> DataFrame:
    """Replace ``text`` with its shingle set's ``size`` and 128-bit ``fingerprint`` (null if empty)."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            tokens, sizes = build_shingle_sets(chunk["text"], shingle_size)
            token_sets = np.split(tokens, lengths_to_offsets(sizes)[1:-1])
            fingerprints = [
                xxhash.xxh3_128_hexdigest(token_set) if len(token_set) else None
                for token_set in token_sets
            ]
            sized_chunk = chunk.drop_columns("text").append_column(
                "size", pa.array(sizes)
            )
            yield sized_chunk.append_column(
                "fingerprint", pa.array(fingerprints, pa.string())
            )

    passthrough_ddl = texts_df.drop("text").schema.toDDL()
    return texts_df.mapInArrow(
        fingerprint_batches, f"{passthrough_ddl}, size long, fingerprint string"
    )


def _build_token_postings(
    chunk: pa.RecordBatch, shingle_size: int, total_tokens: int
) -> Records:
    """Build one posting per token and document, with a default ``count`` of 1.

    To limit skew, a frequent token's first posting carries the count for the whole chunk, so each
    token sends only a few postings per chunk to its bucket. The remaining postings are already
    known to be shared: they carry the negated frequency estimate and are partitioned by document.
    """
    ids, first_indices = np.unique(chunk["id"].to_numpy(), return_index=True)
    tokens, sizes = build_shingle_sets(chunk["text"].take(first_indices), shingle_size)
    keys = np.sort(
        tokens.view(np.uint64) << _ROW_BITS | lengths_to_run_ids(sizes).view(np.uint64)
    )
    tokens = (keys >> _ROW_BITS).view(np.int64)
    starts, doc_counts = find_equal_runs(tokens)
    starts = starts[doc_counts > FREQUENT_TOKEN_THRESHOLD]
    doc_counts = doc_counts[doc_counts > FREQUENT_TOKEN_THRESHOLD]
    counts = np.ones(len(tokens), np.int64)
    counts[concat_ranges(starts, doc_counts)] = np.repeat(
        -doc_counts * (total_tokens // max(len(tokens), 1)), doc_counts
    )
    counts[starts] = doc_counts
    return {"token": tokens, "id": ids[keys.astype(np.uint16)], "count": counts}


def _filter_shared_tokens(postings: Records) -> Records:
    """Keep postings of tokens found in multiple documents and add their log-scaled ``frequency``."""
    order = np.argsort(postings["token"])
    starts, run_lengths = find_equal_runs(postings["token"][order])
    counts = postings["count"][order]
    token_totals = np.diff(
        lengths_to_offsets(np.maximum(counts, 0))[np.append(starts, len(counts))]
    )
    frequency = np.where(counts < 0, -counts, np.repeat(token_totals, run_lengths))
    shared_indices = order[frequency > 1]
    log_frequency = (2 * np.log2(frequency[frequency > 1])).astype(np.int64)
    return {name: postings[name][shared_indices] for name in ("token", "id")} | {
        "frequency": log_frequency
    }


def _collect_candidates(
    postings: Records, sets: pa.Table, threshold: Fraction
) -> pa.Table:
    """Group shared tokens by document and keep documents with enough to reach ``threshold``."""
    order = np.lexsort((postings["token"], postings["id"]))
    run_starts = [find_equal_runs(postings[name][order])[0] for name in ("token", "id")]
    order = order[np.union1d(*run_starts)]
    order = order[np.lexsort((postings["frequency"][order], postings["id"][order]))]
    ids, tokens, frequency = (
        postings[name][order] for name in ("id", "token", "frequency")
    )

    starts, shared_counts = find_equal_runs(ids)
    sets = sets.sort_by("id")
    sets = sets.take(np.searchsorted(sets["id"].to_numpy(), ids[starts]))
    min_overlap = -(
        -sets["size"].to_numpy() * threshold.numerator // threshold.denominator
    )
    is_candidate = shared_counts >= min_overlap
    starts = starts[is_candidate]
    shared_counts = shared_counts[is_candidate]
    min_overlap = min_overlap[is_candidate]
    median_frequency = frequency[starts + shared_counts // 2]
    indices = concat_ranges(starts, shared_counts)
    is_near_median = (
        abs(frequency[indices] - np.repeat(median_frequency, shared_counts)) <= 2
    )
    min_hashes = np.full(len(starts), np.iinfo(np.int64).max)
    np.minimum.at(
        min_hashes,
        lengths_to_run_ids(shared_counts)[is_near_median],
        tokens[indices][is_near_median],
    )
    return pa.table(
        {
            name: sets[name].filter(pa.array(is_candidate))
            for name in ("id", "size", "copies")
        }
        | {
            "probes": shared_counts - min_overlap + 1,
            "frequency": median_frequency,
            "family": min_hashes,
        }
        | {"tokens": to_list_array(tokens[indices], shared_counts)}
    )


def find_candidate_sets(
    texts_df: DataFrame, sets_df: DataFrame, shingle_size: int, threshold: Fraction
) -> DataFrame:
    """Return documents that share at least ``threshold`` of their tokens with the rest of the corpus.

    ``sets_df`` has the ``id``, ``size`` and ``copies`` of every text. A token unique to one document
    cannot be in an intersection, so ``tokens`` lists only shared tokens, rarest first. ``probes`` is
    the prefix filter length: any match contains one of the first ``probes`` tokens. ``frequency`` is
    the median token's frequency, and ``family`` is the smallest token with a similar frequency.
    This MinHash ignores both document-specific edits and boilerplate, so most near-duplicates have
    the same value.
    """
    total_tokens = sets_df.agg(F.zeroifnull(F.sum("size"))).first()[0]
    num_buckets = get_partition_count(texts_df, math.ceil(total_tokens / BUCKET_TOKENS))

    def get_document_keys(postings: Records) -> np.ndarray:
        return postings["id"] % _MODULUS * _MULTIPLIER % _MODULUS

    def get_token_keys(postings: Records) -> np.ndarray:
        partition_keys = postings["token"].copy()
        is_estimated = postings["count"] < 0
        partition_keys[is_estimated] = get_document_keys(
            {"id": postings["id"][is_estimated]}
        )
        return partition_keys

    token_partitioner = BucketPartitioner(
        ("token", "id", "count"), get_token_keys, num_buckets
    )
    doc_partitioner = BucketPartitioner(
        ("token", "id", "frequency"), get_document_keys, num_buckets
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            yield from token_partitioner.parcels(
                _build_token_postings(chunk, shingle_size, total_tokens)
            ).to_batches()

    def count_tokens(packed_postings: pa.Table) -> pa.Table:
        return doc_partitioner.parcels(
            _filter_shared_tokens(token_partitioner.records(packed_postings))
        )

    def collect_bucket_candidates(
        packed_postings: pa.Table, bucket_sets: pa.Table
    ) -> pa.Table:
        return _collect_candidates(
            doc_partitioner.records(packed_postings), bucket_sets, threshold
        )

    # Sort so that a retried task produces the same chunks and emits the same packed postings.
    postings_df = texts_df.sortWithinPartitions("id").mapInArrow(
        emit_postings, token_partitioner.schema
    )
    shared_df = token_partitioner.by_bucket(postings_df).applyInArrow(
        count_tokens, doc_partitioner.schema
    )
    doc_bucket = F.pmod("id", F.lit(_MODULUS)) * _MULTIPLIER % _MODULUS % num_buckets
    return (
        doc_partitioner.by_bucket(shared_df)
        .cogroup(
            doc_partitioner.one_task_each(
                sets_df.select("id", "size", "copies", doc_bucket.alias("bucket"))
            )
        )
        .applyInArrow(
            collect_bucket_candidates,
            "id long, size long, copies long, probes long, frequency long, family long,"
            " tokens array<long>",
        )
    )
