"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous stage. Results are checkpointed to Parquet, so
a lost executor or a failed stage never triggers recomputation of earlier stages.
"""

from pyspark.sql import DataFrame, SparkSession

from feedgauge.llm import settings
from feedgauge.llm.language_id import filter_by_language
from feedgauge.llm.language_model import train_language_model
from feedgauge.llm.mixing import mix_sources, explode_copies
from feedgauge.llm.near_duplicates import drop_near_duplicates
from feedgauge.llm.packing import assemble_sequences, pack, with_checksums
from feedgauge.llm.pseudonyms import pseudonymize
from feedgauge.llm.tables import DOCUMENT_COLUMNS, read_documents
from feedgauge.llm.texts import word_count
from feedgauge.llm.tokenization import tokenize_documents
from feedgauge.plans.checkpoints import resolve_output_folder


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language ID model on the source's labels and drop documents in other languages."""
    model = train_language_model(read_documents(spark, sf_dir))
    return filter_by_language(docs.select(DOCUMENT_COLUMNS), model)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of exact or near duplicates."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms of the same length, so ``n_chars`` remains valid."""
    return pseudonymize(
        docs.select(DOCUMENT_COLUMNS), settings.get_pseudonym_key(spark)
    ).drop("spans")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match each source's target weight."""
    mixed = mix_sources(
        docs.select(DOCUMENT_COLUMNS),
        settings.MIX_WEIGHTS,
        word_count("text"),
        settings.MIX_VOLUME,
        settings.MIX_PASSES,
    )
    return explode_copies(mixed).select(DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return all document chunks, including repeats, with token IDs and sequence positions."""
    tokenizer_path = settings.get_tokenizer_path()
    chunks = tokenize_documents(
        docs, tokenizer_path, settings.SEQUENCE_TOKENS, settings.END_ID
    )
    return pack(with_checksums(chunks), settings.SEQUENCE_TOKENS)


STAGES = [
    ("language_id", filter_languages),
    ("ngram_jaccard_join", deduplicate),
    ("pii", replace_personal_data),
    ("source_mixing", mix),
    ("best_fit_packing", pack_sequences),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Run all stages on a source's documents, writing each result to a subfolder of ``output``.

    Returns the packed chunks with their token IDs. If ``output`` is set, the chunks are also
    assembled into one row per training sequence and written to its ``sequences`` subfolder.
    """
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage_path = resolve_output_folder(spark, output, name)
        stage(spark, docs, sf_dir).write.parquet(stage_path)
        docs = spark.read.parquet(stage_path)
    if output is not None:
        assemble_sequences(docs).write.parquet(
            resolve_output_folder(spark, output, "sequences")
        )
    return docs
