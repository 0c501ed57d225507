"""Verify the output of each pipeline stage. The injected PII is synthetic."""

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from feedgauge.llm import settings
from feedgauge.llm.tables import DOCUMENT_COLUMNS, DOCUMENTS_SCHEMA, read_documents
from tests.llm.building import with_clashing_columns

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]
CARD_NUMBER = "4111111111111111"


@pytest.fixture(scope="module")
def stages(spark, small_tables, tmp_path_factory) -> dict[str, pd.DataFrame]:
    data_dir = tmp_path_factory.mktemp("pipeline")
    documents = read_documents(spark, small_tables)
    words = documents.where("lang = 'en' AND n_chars > 2000").first().text.split()
    injected_rows = [
        (1000, None, None, None, None),
        (1001, "", "en", "src0", 0),
        (1002, "Это написано по-русски", "en", "src0", 22),
        (1003, " ".join(words), "en", "src1", 1),
        (1004, " ".join(words[:-3]), None, None, None),
        *[(1005, " ".join([CARD_NUMBER, *words[::-1]]), "de", None, 1)] * 2,
        (1006, " ".join(sorted(words) * 40), "en", None, 1),
    ]
    input_df = with_clashing_columns(
        documents.union(spark.createDataFrame(injected_rows, DOCUMENTS_SCHEMA))
    )
    input_df.write.parquet(f"{data_dir}/documents.parquet")
    corpus_pipeline.run_pipeline(spark, str(data_dir), f"{data_dir}/out")
    return {
        name: pd.read_parquet(data_dir / "out" / name)
        for name in [*STAGE_NAMES, "sequences"]
    }


def test_intermediate_stages_return_document_columns(stages):
    assert all(
        list(stages[name].columns) == DOCUMENT_COLUMNS for name in STAGE_NAMES[:-1]
    )


def test_language_id_drops_unknown_languages_and_corrects_labels(stages):
    filtered_df = stages["language_id"]
    assert set(filtered_df.doc_id) == {*range(200), 1003, 1004, 1005, 1006}
    assert set(filtered_df.lang[filtered_df.doc_id > 1000]) == {"en"}


def test_removes_duplicates(stages):
    deduplicated_df = stages["ngram_jaccard_join"]
    assert (
        deduplicated_df.doc_id.is_unique
        and deduplicated_df.text.is_unique
        and len(deduplicated_df) > 160
    )
    assert set(deduplicated_df.doc_id[deduplicated_df.doc_id >= 1000]) == {1005, 1006}


def test_masks_pii_and_preserves_other_text(stages):
    joined_df = stages["ngram_jaccard_join"].merge(stages["pii"], "outer", "doc_id")
    assert (
        joined_df.text_x.str.contains(CARD_NUMBER).any()
        and not joined_df.text_y.str.contains(CARD_NUMBER).any()
    )
    assert joined_df.text_x.str.len().equals(joined_df.text_y.str.len())
    assert (
        joined_df.text_x[joined_df.text_x != joined_df.text_y].str.contains(r"\d").all()
    )


def test_source_mixing_upsamples_and_downsamples_documents(stages):
    words_before, words_after = (
        stages[name].text.str.split().str.len().sum() for name in STAGE_NAMES[2:4]
    )
    copies = (
        stages["source_mixing"]
        .doc_id.value_counts()
        .reindex(stages["pii"].doc_id)
        .fillna(0)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.1) and set(
        copies
    ) == {0, 1, 2}


def test_packs_every_document_copy(stages):
    packed_df = stages["best_fit_packing"]
    assert sorted(packed_df.doc_id[packed_df.piece == 0]) == sorted(
        stages["source_mixing"].doc_id
    )
    sequence_lengths = packed_df.groupby("sequence_id").length.sum()
    assert sequence_lengths.max() <= 2048 and sequence_lengths.mean() > 2000


def test_written_sequences_contain_every_token_of_mixed_corpus(stages):
    tokenizer = Tokenizer.from_file(settings.get_tokenizer_path())
    seq_len = settings.SEQUENCE_TOKENS
    expected, actual = [], []
    for row in stages["source_mixing"].itertuples():
        ids = [
            *tokenizer.encode(row.text, add_special_tokens=False).ids,
            settings.END_ID,
        ]
        expected += [
            (row.doc_id, n // seq_len, ids[n : n + seq_len])
            for n in range(0, len(ids), seq_len)
        ]
    for row in stages["sequences"].itertuples():
        split_offsets = [piece["offset"] for piece in row.pieces[1:]]
        for piece, ids in zip(
            row.pieces, np.split(np.frombuffer(row.ids, "<u4"), split_offsets)
        ):
            actual.append((piece["doc_id"], piece["piece"], ids.tolist()))
    assert sorted(actual) == sorted(expected)


def test_pipeline_handles_empty_input(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("name, rows", list(zip(STAGE_NAMES, [0, 3, 4, 0, 4])))
def test_stage_handles_empty_rows_with_clashing_columns(
    spark, small_tables, name, rows
):
    edge_cases = [(None,) * 5, (1, None, None, None, None), *[(2, "", "", "", 0)] * 2]
    documents = with_clashing_columns(
        spark.createDataFrame(edge_cases, DOCUMENTS_SCHEMA)
    )
    assert (
        dict(corpus_pipeline.STAGES)[name](spark, documents, small_tables).count()
        == rows
    )
