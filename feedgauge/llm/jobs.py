"""Corpus jobs, each of which applies one operator to a full source table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.llm import settings
from feedgauge.llm.addresses import url_host
from feedgauge.llm.embedding_dedup import THRESHOLD, dedup_embeddings
from feedgauge.llm.html_extraction import extract_main_text
from feedgauge.llm.language_id import declared_language, fuse_evidence, visible_text
from feedgauge.llm.language_model import TEXTS_PER_LANGUAGE, train_language_model
from feedgauge.llm.mixing import mix_sources
from feedgauge.llm.near_duplicates import jaccard_join
from feedgauge.llm.packing import assemble_sequences, pack, with_checksums
from feedgauge.llm.pseudonyms import pseudonymize
from feedgauge.llm.sharding import assign_shards, write_shards
from feedgauge.llm.tables import read_documents, read_embeddings, read_pages
from feedgauge.llm.texts import word_count
from feedgauge.llm.tokenization import tokenize_documents
from feedgauge.llm.top_k import top_inner_products
from feedgauge.llm.url_filter import (
    classify_urls,
    label_by_host_words,
    match_list_entry,
)
from feedgauge.llm.url_rules import mine_rules
from feedgauge.llm.vectors import quantize
from feedgauge.plans.checkpoints import materialize


def pseudonymized_documents(spark: SparkSession, source: str) -> DataFrame:
    """Replace PII with linked pseudonyms and return each text with its replacement spans."""
    documents = read_documents(spark, source).select("doc_id", "text")
    pseudonymized = pseudonymize(documents, settings.get_pseudonym_key(spark))
    return pseudonymized.withColumn("n_replaced", F.size("spans"))


def document_shards(
    spark: SparkSession,
    source: str,
    shards: int = settings.SHARDS,
    output: str | None = None,
) -> DataFrame:
    """Assign documents to shards balanced by byte size, co-locating identical texts.

    Returns each document's shard position, size and checksum. Null text counts as zero bytes. If
    ``output`` is set, the shards are also written to that directory, which must be new.
    """
    documents = read_documents(spark, source).withColumns(
        {
            "size": F.zeroifnull(F.octet_length("text")).cast("long")
            + settings.RECORD_BYTES,
            "text_crc32": F.zeroifnull(F.crc32(F.col("text").cast("binary"))),
            "text_hash": F.xxhash64("text"),
        }
    )
    if output is None:
        documents = materialize(
            documents.select("doc_id", "size", "text_crc32", "text_hash")
        )
    sharded = assign_shards(documents, shards, group="text_hash", size="size")
    if output is not None:
        write_shards(sharded.drop("text_hash"), output)
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def source_mix(
    spark: SparkSession,
    source: str,
    weights: Sequence[float] = settings.MIX_WEIGHTS,
    volume: float = settings.MIX_VOLUME,
    max_passes: int = settings.MIX_PASSES,
) -> DataFrame:
    """Mix sources to target weights and return the number of words each document contributes."""
    size = word_count("text").alias("size")
    doc_sizes = materialize(
        read_documents(spark, source).select("doc_id", "source", size)
    )
    return mix_sources(doc_sizes, weights, "size", volume, max_passes).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def corpus_languages(
    spark: SparkSession, source: str, texts_per_language: int = TEXTS_PER_LANGUAGE
) -> DataFrame:
    """Identify the language of every document and page, with a confidence score.

    The text model is trained on a sample of labelled documents. In addition to the text, pages use
    their declared language, domain suffix and host as evidence, and documents use their source.
    Each output row has either a ``doc_id`` or a ``page_id``.
    """
    documents = read_documents(spark, source)
    model = train_language_model(documents, texts_per_language)
    pages = read_pages(spark, source).select(
        "page_id",
        url_host("url").alias("host"),
        declared_language("html").alias("declared"),
        visible_text("html").alias("text"),
    )
    texts = documents.selectExpr("doc_id", "source AS host", "text").unionByName(
        pages, True
    )
    scored = materialize(
        texts.withColumn("scores", model.log_likelihoods("text")).drop("text")
    )
    return fuse_evidence(scored, model.classes, "scores", "host", "declared").select(
        "doc_id", "page_id", "language", "confidence", "accepted"
    )


def packed_sequences(
    spark: SparkSession,
    source: str,
    tokenizer: str | None = None,
    tokens: int = settings.SEQUENCE_TOKENS,
    end_id: int = settings.END_ID,
    output: str | None = None,
) -> DataFrame:
    """Tokenize documents and bin-pack them into sequences, splitting only oversized documents.

    Returns each chunk's position and checksum. If ``output`` is set, the sequences' token IDs are
    also written to that directory, which must be new.
    """
    tokenizer = tokenizer or settings.get_tokenizer_path()
    chunks = with_checksums(
        tokenize_documents(read_documents(spark, source), tokenizer, tokens, end_id)
    )
    if output is None:
        return pack(chunks.drop("ids"), tokens)
    packed = pack(chunks, tokens)
    assemble_sequences(packed).write.parquet(output)
    return packed.drop("ids")


def similar_documents(
    spark: SparkSession,
    source: str,
    width: int = settings.REPORT_SHINGLE_WORDS,
    threshold: float = settings.REPORT_SIMILARITY,
) -> DataFrame:
    """Return each document's near-duplicate component and link count by exact shingle overlap."""
    return jaccard_join(read_documents(spark, source), width, threshold)


def embedding_duplicates(
    spark: SparkSession, source: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Group near-duplicate vectors by cosine similarity and flag the one to keep per group."""
    return dedup_embeddings(read_embeddings(spark, source), threshold)


def nearest_embeddings(
    spark: SparkSession,
    source: str,
    k: int = settings.NEIGHBOURS,
    query_stride: int = settings.QUERY_STRIDE,
) -> DataFrame:
    """Return each query vector's exact top-k inner products over all quantized vectors."""
    vectors = read_embeddings(spark, source)
    vectors = vectors.withColumn(
        "embedding", quantize("embedding", settings.QUANTIZATION)
    )
    return top_inner_products(
        vectors.filter(F.col("vec_id") % query_stride == 0), vectors, k
    )


def url_verdicts(
    spark: SparkSession, source: str, labels: str | None = None
) -> DataFrame:
    """Allow or block each page URL using the URL list, falling back to rules mined from labels.

    ``labels`` is the path to a Parquet table of reviewed URLs with ``url`` and ``blocked`` columns.
    If omitted, URLs that match no list entry are labelled by keywords in their hostnames.
    """
    pages = read_pages(spark, source).select("page_id", "url")
    if labels is None:
        unlisted = pages.filter(
            match_list_entry("url", settings.URL_LIST_ENTRIES).isNull()
        )
        labelled = label_by_host_words(unlisted, settings.BLOCKED_HOST_WORDS)
    else:
        labelled = spark.read.parquet(labels)
    return classify_urls(pages, settings.URL_LIST_ENTRIES, mine_rules(labelled)).drop(
        "url"
    )


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract each page's article as plain text, with site boilerplate removed."""
    return extract_main_text(read_pages(spark, source)).selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )
