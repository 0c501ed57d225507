import numpy as np
import pytest
from pyspark.sql import functions as F

from feedgauge.llm import jobs
from feedgauge.llm.addresses import host_domain, host_suffix
from feedgauge.llm.language_id import (
    declared_language,
    fuse_evidence,
    filter_by_language,
    visible_text,
)
from feedgauge.llm.language_model import train_language_model
from feedgauge.llm.tables import read_documents
from tests.llm.building import assert_passed_through, with_clashing_columns

CLASSES = ("de", "en", "und")
GERMAN = [99.0, 0.0, 0.0]
ENGLISH = [0.0, 99.0, 0.0]
EITHER = [99.0, 99.0, 0.0]


def run_fuse_evidence(spark, rows: list[tuple]) -> dict:
    df = spark.createDataFrame(
        rows, "name string, odds array<double>, at string, says string"
    )
    return {
        row.name: row
        for row in fuse_evidence(df, CLASSES, "odds", "at", "says").collect()
    }


@pytest.fixture(scope="module")
def model(spark, large_tables):
    return train_language_model(
        read_documents(spark, large_tables).filter("doc_id % 2 = 0"), 200
    )


def test_identifies_language_of_held_out_documents_and_excerpts(
    spark, large_tables, model
):
    held_out_df = read_documents(spark, large_tables).filter("doc_id % 2 = 1")
    for text, min_accuracy in (
        (F.col("text"), 0.995),
        (F.right("text", F.lit(200)), 0.9),
    ):
        result_df = fuse_evidence(
            held_out_df, model.classes, model.log_likelihoods(text), "source"
        )
        assert (
            result_df.selectExpr("avg(int(accepted AND language = lang))").first()[0]
            > min_accuracy
        )


def test_learns_and_retains_rarest_of_many_languages(spark):
    # Each synthetic language has a single word, written in characters unique to that language.
    words = {
        f"x{n:03}": "".join(chr(0x4E00 + 67 * n + k) for k in range(6))
        for n in range(130)
    }
    rows = [(f"{word} " * 20, lang, "source") for lang, word in words.items()]
    documents = spark.createDataFrame(
        rows + rows[:120], "text string, lang string, source string"
    )
    model = train_language_model(documents)
    assert model.languages == tuple(words)
    assert sorted(filter_by_language(documents, model).collect()) == sorted(
        documents.collect()
    )


def test_each_evidence_type_resolves_ambiguous_text(spark, nothing_is_small):
    rows = [("", ENGLISH, f"site{n}.com", None) for n in range(60)]
    rows += [
        ("", GERMAN, "de.mixed.com", None),
        ("", ENGLISH, "en.mixed.com", None),
    ] * 10
    rows += [("", GERMAN, "a.german.com", None)] * 10
    rows += [("", GERMAN, f"site{n}.berlin", None) for n in range(10)]
    cases = {
        "corpus": ("new.com", None, "en"),
        "no host": (None, "xx", "en"),
        "declaration": ("other.com", "de", "de"),
        "host": ("de.mixed.com", None, "de"),
        "other host": ("en.mixed.com", None, "en"),
        "domain": ("b.german.com", None, "de"),
        "learnt suffix": ("new.berlin", None, "de"),
        "national suffix": ("new.at", None, "de"),
    }
    rows += [
        (name, EITHER, host, declared_lang)
        for name, (host, declared_lang, _) in cases.items()
    ]
    actual = run_fuse_evidence(
        spark, [*rows, ("clear text", ENGLISH, "a.german.com", "de")]
    )
    assert {name: actual[name].language for name in cases} == {
        n: c[2] for n, c in cases.items()
    }
    assert actual["clear text"].language == "en"


def test_posterior_matches_smoothed_leave_one_out_frequency(spark):
    rows = [("", GERMAN, "a.x.com", None), *[("", ENGLISH, "y.com", None)] * 2]
    actual = run_fuse_evidence(spark, [*rows, ("asked", EITHER, "a.x.com", None)])[
        "asked"
    ]
    prior = np.array([2.5, 3.5, 1]) / 7
    for other_counts in ([1, 2, 0], [1, 0, 0], [1, 0, 0]):
        prior = (other_counts + 5 * prior) / (sum(other_counts) + 5)
    assert actual.language == "de" and actual.confidence == pytest.approx(
        prior[0] / prior[:2].sum()
    )
    assert run_fuse_evidence(spark, [("tie", EITHER, None, None)])["tie"][-3:-1] == (
        "de",
        pytest.approx(0.5),
    )


def test_filter_keeps_only_known_languages(spark, large_tables, model):
    samples = read_documents(spark, large_tables)
    french = samples.filter("lang = 'fr' AND n_chars > 2000").first().text
    texts = [
        None,
        "",
        "12 + 3!",
        "Это написано по-русски",
        "这是中文文本",
        french * 300,
        french,
        french,
    ]
    rows = [(min(n, 6), text, None, None) for n, text in enumerate(texts)]
    documents = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string"
    )
    filtered_df = filter_by_language(with_clashing_columns(documents), model)
    assert sorted(filtered_df.select("doc_id", "lang").collect()) == [
        (5, "fr"),
        (6, "fr"),
        (6, "fr"),
    ]
    assert_passed_through(filtered_df, [])
    assert filter_by_language(documents, model, ["en"]).collect() == []
    assert filter_by_language(documents.limit(0), model).collect() == []
    assert (
        filter_by_language(documents, train_language_model(documents)).collect() == []
    )


def test_extracts_declared_language_visible_text_and_host_parts(spark):
    html = F.lit(
        "<HTML dir=ltr xml:lang='DE-at'><script>a<b</script>Tom&amp;<!-- no --><b>Eva"
    )
    hosts = [
        F.lit(host) for host in ("a.b.example.co.uk", "www.example.de:8080", "src1")
    ]
    host_parts = [
        extract(host) for host in hosts for extract in (host_domain, host_suffix)
    ]
    row = (
        spark.range(1)
        .select(declared_language(html), visible_text(html), *host_parts)
        .first()
    )
    assert row[0] == "de" and row[1].split() == ["Tom", "Eva"]
    assert row[2:] == ("example.co.uk", "uk", "example.de:8080", "de", "src1", "")


def test_job_classifies_every_document_and_page(spark, medium_tables):
    result_df = jobs.corpus_languages(spark, medium_tables)
    pages = result_df.join(
        spark.read.parquet(f"{medium_tables}/pages.parquet"), "page_id"
    ).collect()
    documents = result_df.join(read_documents(spark, medium_tables), "doc_id").collect()
    assert (
        len(pages) == 250
        and sum(f"/{row.language}/" in row.url for row in pages) >= 245
    )
    assert (
        len(documents) == 1000
        and sum(row.language == row.lang for row in documents) >= 995
    )
