"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of character n-grams. The texts of each
language are clustered, so that different scripts, genres and short texts get their own centroids.
A text is assigned the language of the centroid with the highest cosine similarity, and is rejected
if that similarity is unusually low for a text of its length.
"""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    explode,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from cupel.llm.columns import named, sanitize_text, with_struct_fields
from cupel.llm.tasks import Fields, to_python_strings, make_text_udf
from cupel.sources.scratch import materialize, materialize_with_count

UNDETERMINED = "und"

_FEATURE_BITS = 14
_NUM_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 3
_NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_KMEANS_ITERATIONS = 12
_MAX_LANGUAGES = 1_000
# Quantile of a language's length-adjusted training similarities that is stored as `typical`.
_TYPICAL_QUANTILE = 0.1


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. Row `i` of `centroids` belongs to `languages[i]`.

    A text of `n` letters in that language usually has a cosine similarity of at least
    `typical[i] * _length_factor(n)` to the centroid.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    typical: np.ndarray


def fit_languages(
    training_docs: DataFrame,
    *,
    text_column: str = "text",
    language_column: str = "lang",
    texts_per_language: int = 1_000,
    centroids_per_language: int = 4,
) -> LanguageModel:
    """Fit a model on at most `texts_per_language` distinct, untruncated texts per language.

    Texts are sampled by hash, so the model is independent of row order and partitioning, and
    duplicates count once. Rows with a null language or no letters are excluded. Each language is
    clustered in its own task.
    """
    docs = training_docs.select(
        named(language_column).cast("string").alias("language"),
        sanitize_text(text_column).alias("text"),
    )
    sample = _sample_per_language(
        docs.where(col("language").isNotNull()), texts_per_language
    )
    vector_schema = "features array<int>, weights array<float>, letters long"
    vectorize_udf = make_text_udf(docs.sparkSession, _sparse_weights, vector_schema)
    vectors = with_struct_fields(sample, vectorize_udf(col("text"))).drop("text")
    vectors = materialize(vectors.where(col("letters") > 0))

    doc_counts = (
        vectors.select(explode("features").alias("feature")).groupBy("feature").count()
    )
    doc_counts = doc_counts.toArrow()
    doc_frequency = np.zeros(_NUM_FEATURES)
    doc_frequency[doc_counts["feature"].to_numpy()] = doc_counts["count"].to_numpy()
    idf = (1 + np.log((1 + vectors.count()) / (1 + doc_frequency))).astype(np.float32)

    def fit_centroids(texts: pa.Table) -> pa.Table:
        return _cluster_language(texts, idf, centroids_per_language)

    centroid_schema = (
        "language string, number long, centroid array<float>, typical double"
    )
    centroid_rows = sorted(
        vectors.groupBy("language")
        .applyInArrow(fit_centroids, centroid_schema)
        .collect()
    )
    return LanguageModel(
        idf,
        np.array([row.centroid for row in centroid_rows], np.float32).reshape(
            -1, _NUM_FEATURES
        ),
        [row.language for row in centroid_rows],
        np.array([row.typical for row in centroid_rows]),
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text_column: str = "text",
    tolerance: float = 0.3,
) -> DataFrame:
    """Add `lang_pred`, `score` and `rejected` to `docs`, replacing any columns with those names.

    `score` is the cosine similarity to the nearest centroid and `lang_pred` is its language, with
    ties broken alphabetically. `rejected` is true when the score is below the typical score by more
    than the fraction `tolerance`, meaning the text is probably not in a trained language. Null
    texts, texts without letters, and all texts scored by an empty model get `und`, 0 and true. Rows
    are scored independently, without a shuffle.
    """
    spark = docs.sparkSession
    predict = partial(
        _predict_languages, spark.sparkContext.broadcast(model), tolerance
    )
    predict_udf = make_text_udf(
        spark, predict, "lang_pred string, score double, rejected boolean"
    )
    return with_struct_fields(docs, predict_udf(sanitize_text(text_column)))


def gram_weights(text: str) -> tuple[np.ndarray, int]:
    """Return the square-root-scaled counts of the text's hashed 1- to 3-grams and its letter count.

    The text is lowercased, and each run of non-word characters is collapsed to a single space.
    """
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    categories = _character_categories()[code_points]
    in_word = categories > 0
    keep_mask = in_word.copy()
    keep_mask[0] = True
    keep_mask[1:] |= in_word[:-1]
    code_points = np.where(in_word, code_points, np.uint32(ord(" ")))[keep_mask]

    hashes = np.zeros(len(code_points) + 1, np.uint32)
    counts = np.zeros(_NUM_FEATURES, np.int64)
    for shift in range(_MAX_NGRAM_LENGTH):
        hashes = (
            hashes[:-1] ^ (hashes[:-1] >> 15) ^ code_points[shift:]
        ) * _NGRAM_HASH_MULTIPLIER
        np.add.at(counts, hashes >> (32 - _FEATURE_BITS), 1)
    return np.sqrt(counts, dtype=np.float32), int(
        np.count_nonzero(categories == ord("L"))
    )


@cache
def _character_categories() -> np.ndarray:
    """Return a lookup table by code point: `ord("L")` for letters, `ord("M")` for marks, else 0."""
    categories = bytes(
        ord(unicodedata.category(chr(code))[0]) for code in range(sys.maxunicode + 1)
    )
    categories = np.frombuffer(categories, np.uint8)
    return np.where(np.isin(categories, list(b"LM")), categories, 0)


def _length_factor(num_letters: np.ndarray | int) -> np.ndarray:
    """Estimate how much cosine similarity shrinks for short texts, which contain fewer n-grams."""
    return (num_letters / (num_letters + 300)) ** (1 / 3)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def _sample_per_language(docs: DataFrame, sample_size: int) -> DataFrame:
    """Return the `sample_size` distinct texts per language with the smallest hashes (`draw`).

    An approximate distinct count per language sets a hash cutoff that keeps about twice the sample
    size. Only those rows are shuffled, regardless of how many texts the language has.
    """
    docs = docs.withColumn("draw", shiftrightunsigned(xxhash64("text"), 1))
    text_counts = docs.groupBy("language").agg(
        approx_count_distinct("draw").alias("texts")
    )
    text_counts, num_languages = materialize_with_count(text_counts)
    if num_languages > _MAX_LANGUAGES:
        raise ValueError(
            f"The language column holds more than {_MAX_LANGUAGES} values."
        )
    is_below_cutoff = col("draw") / 2.0**63 * col("texts") < 2 * sample_size + 50
    candidates = (
        docs.join(broadcast(text_counts), "language")
        .where(is_below_cutoff)
        .drop("texts")
    )
    rank = row_number().over(Window.partitionBy("language").orderBy("draw"))
    ranked = candidates.dropDuplicates(["language", "draw"]).withColumn("rank", rank)
    return ranked.where(col("rank") <= sample_size).drop("rank")


def _sparse_weights(texts: pa.Array) -> Fields:
    fields: dict[str, list] = {"features": [], "weights": [], "letters": []}
    for weights, num_letters in map(gram_weights, to_python_strings(texts)):
        features = np.flatnonzero(weights).astype(np.int32)
        fields["features"].append(features)
        fields["weights"].append(weights[features])
        fields["letters"].append(num_letters)
    return fields


def _cluster_language(texts: pa.Table, idf: np.ndarray, num_clusters: int) -> pa.Table:
    """Run spherical k-means on one language's sample, seeded with its lowest-hash texts."""
    texts = texts.sort_by("draw")
    features, weights = (
        texts[name].combine_chunks() for name in ("features", "weights")
    )
    vectors = np.zeros((len(texts), _NUM_FEATURES), np.float32)
    vectors[features.value_parent_indices(), features.flatten()] = weights.flatten()
    vectors *= idf
    vectors /= np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]

    centroids = vectors[:num_clusters]
    for _ in range(_KMEANS_ITERATIONS):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        centroids = _l2_normalize((nearest == np.unique(nearest)[:, None]) @ vectors)
    similarities = (vectors @ centroids.T).max(axis=1) / _length_factor(
        texts["letters"].to_numpy()
    )
    return pa.table(
        {
            "language": pa.repeat(texts["language"][0], len(centroids)),
            "number": range(len(centroids)),
            "centroid": list(centroids),
            "typical": [np.quantile(similarities, _TYPICAL_QUANTILE)] * len(centroids),
        }
    )


def _predict_languages(
    shared: Broadcast[LanguageModel], tolerance: float, texts: pa.Array
) -> Fields:
    model = shared.value
    languages = [UNDETERMINED] * len(texts)
    scores = np.zeros(len(texts))
    rejected = np.ones(len(texts), bool)
    for row, (weights, num_letters) in enumerate(
        map(gram_weights, to_python_strings(texts))
    ):
        if num_letters and model.languages:
            similarities = model.centroids @ _l2_normalize(weights * model.idf)
            nearest = similarities.argmax()
            languages[row], scores[row] = model.languages[nearest], min(
                similarities[nearest], 1
            )
            typical_score = model.typical[nearest] * _length_factor(num_letters)
            rejected[row] = scores[row] < (1 - tolerance) * min(typical_score, 1)
    return {"lang_pred": languages, "score": scores, "rejected": rejected}
