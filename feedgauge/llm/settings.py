"""Production settings for the corpus jobs and the pipeline."""

import os
import warnings

from pyspark.sql import SparkSession

from feedgauge.llm.url_filter import ALLOW, BLOCK, UrlListEntry

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_SETTING = "spark.feedgauge.pseudonym.secret"
INSECURE_DEFAULT_KEY = "a public key for trial runs"

SHARDS = 40
# Storage overhead per record, excluding its text.
RECORD_BYTES = 16

MIX_WEIGHTS = (5.0, 2.0, 1.0)
MIX_VOLUME = 1.5
MIX_PASSES = 2

SEQUENCE_TOKENS = 2048
END_ID = 0
TOKENIZER = "word_bpe_49k.json"

# The similarity report uses a stricter threshold and shorter shingles than near-duplicate removal.
REPORT_SHINGLE_WORDS = 4
REPORT_SIMILARITY = 0.85

NEIGHBOURS = 5
QUANTIZATION = 256
# Vectors whose ID is divisible by this are used as queries in the nearest-neighbour report.
QUERY_STRIDE = 50

URL_LIST_ENTRIES = (
    UrlListEntry(BLOCK, "net", "/"),
    UrlListEntry(ALLOW, "example.net", "/en/"),
    UrlListEntry(BLOCK, "example.com", "/de/"),
    UrlListEntry(ALLOW, "org", "/fr/"),
)
# Hostname keywords that indicate gambling, adult, drug, advertising and spam sites.
BLOCKED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)


def get_tokenizer_path() -> str:
    """Return the production tokenizer path, based on the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonymization key, or warn and fall back to an insecure default."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        warnings.warn(
            f"{PSEUDONYM_KEY_SETTING} is unset, so anyone can undo the pseudonyms"
        )
    return key or INSECURE_DEFAULT_KEY
