"""A k-nearest-neighbours (kNN) text quality classifier.

Texts are compared in a latent semantic space spanned by the top singular vectors of the labelled
texts' term matrix. The terms cover word shapes and n-gram repetition as well as words, since
low-quality text often has an ordinary vocabulary. The labelled vectors are broadcast, and texts are
scored in batches by exact, brute-force search.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from cupel.llm.columns import named, sanitize_text, with_struct_fields
from cupel.llm.tasks import Fields, make_text_udf
from cupel.llm.words import hash_strings, shingle_hashes, sorted_unique, split_words
from cupel.sources.scratch import materialize

# Word shape features, one bit per pattern.
_WORD_SHAPE_PATTERNS = (
    r"\p{Ll}|\p{Lo}",
    r"\p{Lu}",
    r"\p{N}",
    r"[.,;:]",
    r"[^\p{L}\p{M}\p{N}.,;:]",
)
_LENGTH_BUCKET_BOUNDS = (2, 4, 8, 16)
_NUM_SHAPE_TERMS = (len(_LENGTH_BUCKET_BOUNDS) + 1) << len(_WORD_SHAPE_PATTERNS)
# Each n-gram size adds two terms: the number of distinct n-grams and the number of repeats.
_REPEAT_NGRAM_SIZES = (2, 5)
_NUM_WORD_TERMS = 2048 - _NUM_SHAPE_TERMS - 2 * len(_REPEAT_NGRAM_SIZES)
_NUM_TERMS = _NUM_WORD_TERMS + _NUM_SHAPE_TERMS + 2 * len(_REPEAT_NGRAM_SIZES)

_POWER_ITERATIONS = 4
_TEXT_BATCH_SIZE = 256


@dataclass(frozen=True)
class KnnQualityModel:
    """A fitted kNN quality model.

    `projection` maps term vectors to latent vectors. `vectors` has one unit-length row per label.
    """

    idf: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    max_voters: int = 8_000,
    dimensions: int = 64,
) -> KnnQualityModel:
    """Fit the latent space and the kNN model on at most `max_voters` labelled documents.

    Documents are sampled by a hash of the id, before any text is read. Labels are 0 or 1. Null
    labels, labels without a document and texts with no words are dropped. Duplicate texts are
    merged into one training example with the mean of their labels.
    """
    docs = docs.select(
        named(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    doc_labels = labels.select(
        named(id_column).alias("id"), named(label_column).alias("mark")
    ).dropna()
    doc_labels = doc_labels.groupBy("id").agg(
        avg(col("mark").cast("double")).alias("label")
    )
    doc_labels = doc_labels.join(docs.select("id").distinct(), "id", "left_semi")
    sampled_labels = broadcast(
        doc_labels.orderBy(xxhash64("id"), "id").limit(max_voters)
    )
    sample = (
        docs.join(sampled_labels, "id").groupBy("text").agg(avg("label").alias("label"))
    )

    schema_ddl = "terms array<short>, counts array<float>"
    term_counts_udf = make_text_udf(docs.sparkSession, _sparse_term_counts, schema_ddl)
    sample = with_struct_fields(sample, term_counts_udf(col("text"))).withColumn(
        "draw", xxhash64("text")
    )
    sample = materialize(sample.drop("text").where(F.size("terms") > 0))
    # One id can map to many texts, so apply the limit to the texts as well.
    sampled_hashes = sample.select("draw").orderBy("draw").limit(max_voters)
    table = (
        sample.join(broadcast(sampled_hashes), "draw", "left_semi")
        .toArrow()
        .sort_by("draw")
    )
    return _fit_truncated_svd(table, dimensions)


def score_quality(
    docs: DataFrame,
    model: KnnQualityModel,
    *,
    text_column: str = "text",
    neighbours: int = 15,
    softness: float = 0.05,
) -> DataFrame:
    """Add `score` (0 to 1) and `similarity` to `docs`, replacing columns of the same names.

    `score` is the weighted mean label of the `neighbours` nearest training examples, including
    ties at the cutoff. The weights are a softmax over cosine similarity with temperature
    `softness`. `similarity` is the cosine similarity to the nearest example.

    A null text or one with no words scores 0. If the model has no training examples, every other
    text scores 0.5. Rows are scored independently, with no shuffle.
    """
    spark = docs.sparkSession
    score_batch = partial(
        _score_batch, spark.sparkContext.broadcast(model), neighbours, softness
    )
    score_udf = make_text_udf(spark, score_batch, "score double, similarity double")
    return with_struct_fields(docs, score_udf(sanitize_text(text_column)))


def term_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield a vector of word, word shape and repetition term counts for each text."""
    words = split_words(texts)
    vocabulary = words.vocabulary
    word_terms = (hash_strings(pc.utf8_lower(vocabulary)) % _NUM_WORD_TERMS).astype(
        np.int64
    )
    shape_terms = np.digitize(pc.utf8_length(vocabulary), _LENGTH_BUCKET_BOUNDS)
    for pattern in _WORD_SHAPE_PATTERNS:
        shape_terms = 2 * shape_terms + np.asarray(
            pc.match_substring_regex(vocabulary, pattern)
        )
    for codes, hashes in zip(
        words.per_text(words.codes), words.per_text(words.hashes())
    ):
        parts = [
            np.bincount(word_terms[codes], minlength=_NUM_WORD_TERMS),
            np.bincount(shape_terms[codes], minlength=_NUM_SHAPE_TERMS),
        ]
        for ngrams in (shingle_hashes(hashes, size) for size in _REPEAT_NGRAM_SIZES):
            n_distinct = len(sorted_unique(ngrams))
            parts.append([n_distinct, len(ngrams) - n_distinct])
        yield np.concatenate(parts, dtype=np.float32)


def latent_vectors(counts: np.ndarray, model: KnnQualityModel) -> np.ndarray:
    """Project each row of term counts to a unit latent vector, or zero if the text has no words."""
    return _normalize(_weigh(counts.copy(), model.idf) @ model.projection)


def _weigh(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Convert counts to sublinear TF-IDF weights in place, weighting each term group equally."""
    weights = np.sqrt(counts, out=counts)
    words, shapes, repeats = np.split(
        weights, [_NUM_WORD_TERMS, _NUM_WORD_TERMS + _NUM_SHAPE_TERMS], axis=1
    )
    words *= idf
    for term_group in (words, shapes, repeats):
        _normalize(term_group)
    return weights


def _normalize(rows: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]
    return np.divide(rows, norms, out=rows, where=norms > 0)


def _sparse_term_counts(texts: pa.Array) -> Fields:
    fields: dict[str, list] = {"terms": [], "counts": []}
    for counts in term_counts(texts):
        terms = np.flatnonzero(counts).astype(np.int16)
        fields["terms"].append(terms)
        fields["counts"].append(counts[terms])
    return fields


def _fit_truncated_svd(sample: pa.Table, dimensions: int) -> KnnQualityModel:
    """Fit the model with a truncated SVD, computed by subspace iteration with a fixed seed."""
    terms, counts = (sample[name].combine_chunks() for name in ("terms", "counts"))
    matrix = np.zeros((len(sample), _NUM_TERMS), np.float32)
    matrix[terms.value_parent_indices(), terms.flatten()] = counts.flatten()
    doc_freqs = np.bincount(terms.flatten().to_numpy(), minlength=_NUM_TERMS)[
        :_NUM_WORD_TERMS
    ]
    idf = (1 + np.log((1 + len(sample)) / (1 + doc_freqs))).astype(np.float32)
    matrix = _weigh(matrix, idf)

    basis = np.random.default_rng(0).standard_normal(
        (_NUM_TERMS, 2 * dimensions), np.float32
    )
    for _ in range(_POWER_ITERATIONS):
        basis = np.linalg.qr(matrix.T @ (matrix @ basis)).Q
    projection = (
        basis @ np.linalg.svd(matrix @ basis, full_matrices=False).Vh[:dimensions].T
    )
    return KnnQualityModel(
        idf, projection, _normalize(matrix @ projection), sample["label"].to_numpy()
    )


def _score_batch(
    shared: Broadcast[KnnQualityModel],
    neighbours: int,
    softness: float,
    texts: pa.Array,
) -> Fields:
    model, scores, similarities = shared.value, [], []
    kth_index = -min(neighbours, len(model.labels))
    for counts in map(np.stack, batched(term_counts(texts), _TEXT_BATCH_SIZE)):
        batch_scores = np.full(len(counts), 0.5)
        max_cosines = np.zeros(len(counts))
        if kth_index:
            cosines = latent_vectors(counts, model) @ model.vectors.T
            max_cosines = cosines.max(axis=1)
            kth_cosines = np.partition(cosines, kth_index)[:, kth_index]
            rows, neighbour_ids = np.nonzero(cosines >= kth_cosines[:, None])
            weights = np.exp(
                (cosines[rows, neighbour_ids] - max_cosines[rows]) / softness
            )
            batch_scores = np.bincount(
                rows, weights * model.labels[neighbour_ids]
            ) / np.bincount(rows, weights)
        scores.append(np.clip(batch_scores, 0, 1) * counts.any(axis=1))
        similarities.append(max_cosines.astype(float))
    return {"score": np.concatenate(scores), "similarity": np.concatenate(similarities)}
