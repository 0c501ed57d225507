"""Text likelihoods per language, from naive Bayes over hashed byte trigrams."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.columns import ColumnOrName
from feedgauge.llm.arrays import lengths_to_offsets
from feedgauge.llm.frames import constant_array
from feedgauge.llm.texts import to_raw_bytes, iter_text_chunks

# The ISO 639 code for an undetermined language.
UNKNOWN = "und"
TEXTS_PER_LANGUAGE = 2000

_FEATURE_BITS = 16
_NUM_FEATURES = 2**_FEATURE_BITS
# Each language is mixed with this share of the unknown one, in which all trigrams are as likely.
_BACKGROUND = 0.05
# A byte is in three trigrams, which naive Bayes would count as independent.
_OVERLAP = 3
_SPACE = ord(" ")
_LETTERS_ONLY = np.array(
    [b if b > 127 or chr(b).isalpha() else _SPACE for b in range(256)], "u4"
)


def _extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For every byte the trigram around it, or 0 if it is no letter, and where the texts part."""
    blank = pa.scalar("", texts.type)
    space = pa.scalar(" ", texts.type)
    padded = pc.binary_join_element_wise(
        blank, pc.utf8_lower(texts.fill_null("")), blank, space
    )
    data, edges = to_raw_bytes(padded)
    letters = _LETTERS_ONLY[data]
    trigrams = letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
    features = np.zeros(len(data), np.intp)
    features[1:-1] = np.maximum(
        trigrams * np.uint32(0x9E3779B1) >> (32 - _FEATURE_BITS), 1
    )
    features *= letters != _SPACE
    return features, edges


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` has, per language and trigram, its log odds against the unknown language."""

    languages: tuple[str, ...]
    weights: np.ndarray

    @property
    def classes(self) -> tuple[str, ...]:
        return (*self.languages, UNKNOWN)

    def _score(self, texts: pa.Array) -> pa.Array:
        features, edges = _extract_trigrams(texts)
        scores = np.zeros((len(texts), len(self.classes)))
        for place, weights in enumerate(self.weights):
            scores[:, place] = (
                np.add.reduceat(weights.take(features), edges[:-1]) / _OVERLAP
            )
        offsets = lengths_to_offsets(np.full(len(texts), len(self.classes))).astype(
            np.int32
        )
        no_letters = np.maximum.reduceat(features, edges[:-1]) == 0
        return pa.ListArray.from_arrays(
            offsets, scores.ravel(), mask=pa.array(no_letters)
        )

    def log_likelihoods(self, text: ColumnOrName) -> Column:
        """The whole text's log-likelihood per class, up to a constant; null without letters."""

        def score(texts: pa.Array) -> pa.Array:
            chunks = iter_text_chunks([pa.record_batch({"text": texts})])
            return pa.concat_arrays([self._score(chunk["text"]) for chunk in chunks])

        # Marked so, the function is not evaluated again for a filter on its result.
        return F.arrow_udf(score, "array<double>").asNondeterministic()(text)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        features, edges = _extract_trigrams(chunk["text"])
        cells = (
            np.repeat(chunk["label"].to_numpy(), np.diff(edges)) * _NUM_FEATURES
            + features
        )
        cell, count = np.unique(cells[features > 0], return_counts=True)
        yield pa.record_batch({"cell": cell, "count": count})


def train_language_model(
    labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE
) -> LanguageModel:
    """Fit on rows with ``text`` and ``lang``: about ``texts_per_language`` whole texts of each.

    The sample is drawn by a hash of the text. Every label is learnt, and adds 256 KB to the model.
    Rows without a label or a text are passed over; without any others the model knows only the
    unknown language.
    """
    labelled = labelled.select("text", "lang").filter(F.col("lang") != UNKNOWN)
    sizes = dict(sorted(labelled.groupBy("lang").count().collect()))
    counts = np.zeros((len(sizes), _NUM_FEATURES))
    if sizes:
        rows_with_label = F.get(
            constant_array(sizes.values()), F.col("label").cast("int")
        )
        cells = (
            labelled.withColumn(
                "label", F.array_position(F.lit(list(sizes)), F.col("lang")) - 1
            )
            .filter(F.pmod(F.xxhash64("text"), rows_with_label) < texts_per_language)
            .select("text", "label")
            .mapInArrow(_count_features, "cell long, count long")
            .groupBy("cell")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        counts.flat[cells["cell"].to_numpy()] = cells["count"].to_numpy()
    shares = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    weights = np.log((1 - _BACKGROUND) * shares * _NUM_FEATURES + _BACKGROUND).astype(
        np.float32
    )
    weights[:, 0] = 0
    return LanguageModel(tuple(sizes), weights)
