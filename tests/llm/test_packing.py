import bisect
import math
import os
import random
import zlib
from unittest import mock

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedgauge.llm import jobs, packing, settings
from feedgauge.llm.packing import pack, min_sequences_needed
from feedgauge.llm.tokenization import Encoder, tokenize_documents
from tests.llm.building import (
    assert_passed_through,
    generate_words,
    with_clashing_columns,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n ",
    "It's 12 o'CLOCK,\tΟΔΟΣ e\u0301 \u0301e İ no\u00a0break\x1cfield 漢字 🙂 <|endoftext|>!",
    "z" * 5000,
    " ".join(generate_words(0, 20_000)),
    *["twice"] * 2,
]


def make_pieces(spark, lengths):
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    return spark.createDataFrame(rows, "doc_id long, piece int, length long")


def validate_and_count_sequences(packed_df: pd.DataFrame, capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity, and return the sequence count."""
    packed_df = packed_df.sort_values(["sequence_id", "offset"])
    end_offsets = packed_df.groupby("sequence_id").length.cumsum()
    assert (end_offsets - packed_df.length == packed_df.offset).all() and (
        end_offsets <= capacity
    ).all()
    return packed_df.sequence_id.nunique()


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


@pytest.mark.parametrize("name", [settings.TOKENIZER, "byte_bpe_50k.json"])
def test_pieces_match_chunked_tokenizer_output(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    documents = spark.createDataFrame(
        list(enumerate(EDGE_CASE_TEXTS)), "doc_id long, text string"
    )
    pieces = sorted(
        tokenize_documents(with_clashing_columns(documents), path, 100, 7).collect()
    )
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        chunks = [
            (start, ids[start : start + 100]) for start in range(0, len(ids), 100)
        ]
        expected = [
            (offset // 100, offset, len(chunk), np.array(chunk, "<u4").tobytes())
            for offset, chunk in chunks
        ]
        assert [row[1:] for row in pieces if row.doc_id == doc_id] == expected


def test_cached_per_word_encoding_matches_full_text_encoding():
    tokenizer = Tokenizer.from_file(settings.get_tokenizer_path())
    encoder = Encoder(tokenizer.to_str())
    parts = [
        *"aAsStéÉßİΣ漢1 \n'.,!?#$)<|>=\u0301\u0338\u00a0\x85",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]

    @examples(deadline=None, max_examples=500)
    @given(st.lists(st.sampled_from(parts), max_size=20).map("".join) | st.text())
    def assert_encodings_match(text: str) -> None:
        ids, _ = encoder.encode(pa.array([text]))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids

    assert_encodings_match()


def test_lower_bound_accounts_for_total_length_and_incompatible_pieces():
    def make_histogram(*lengths: int) -> np.ndarray:
        return np.bincount(np.array(lengths, int), minlength=11)

    assert min_sequences_needed(make_histogram(*[4] * 7), make_histogram()) == 4
    assert min_sequences_needed(make_histogram(4, 4, 1), make_histogram(8, 3, 3)) == 0
    assert min_sequences_needed(make_histogram(6, 3), make_histogram(5, 5)) == 1


def test_assigns_each_piece_to_best_fit_sequence(spark):
    packed_df = pack(make_pieces(spark, [60, 70, 80, 20, 30, 40]), 100).toPandas()
    assert validate_and_count_sequences(packed_df, 100) == 3


def test_approximates_sequential_best_fit_in_few_rounds_regardless_of_partitioning(
    spark,
):
    rng = random.Random(0)
    lengths = [min(512, 1 + int(rng.lognormvariate(4.5, 0.9))) for _ in range(4000)] + [
        97
    ] * 2000
    pieces = make_pieces(spark, lengths)
    with mock.patch.object(packing, "_sweep", wraps=packing._sweep) as sweep_spy:
        packed_df = pack(pieces, 512)
    assert validate_and_count_sequences(
        packed_df.toPandas(), 512
    ) <= 1.005 * best_fit_decreasing(lengths, 512)
    assert sweep_spy.call_count <= 2 * math.log2(512) and packed_df.count() == 6000
    assert sorted(packed_df.collect()) == sorted(
        pack(pieces.repartition(3), 512).collect()
    )


def test_packs_duplicate_single_token_pieces_with_null_ids(spark):
    rows = [(None, None, 1)] * 2500
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, length int")
    pieces = with_clashing_columns(pieces)
    packed_df = pack(pieces, 1000)
    assert (
        packed_df.count() == 2500
        and validate_and_count_sequences(packed_df.toPandas(), 1000) == 3
    )
    assert_passed_through(packed_df, ["sequence_id", "offset"])
    assert pack(pieces.limit(0), 1000).collect() == []


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack(make_pieces(spark, [5, length]), 10)


def test_written_sequences_contain_every_piece_at_its_offset(
    spark, small_tables, tmp_path
):
    packed_df = jobs.packed_sequences(
        spark, small_tables, output=str(tmp_path / "out")
    ).toPandas()
    sequences = pd.read_parquet(tmp_path / "out").set_index("sequence_id").ids
    assert (
        validate_and_count_sequences(packed_df, 2048)
        == len(sequences)
        <= packed_df.length.sum() / 2048 + 3
    )
    for row in packed_df.itertuples():
        ids = sequences[row.sequence_id][4 * row.offset :][: 4 * row.length]
        assert zlib.crc32(ids) == row.ids_crc32
