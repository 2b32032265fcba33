"""Queries that run each corpus operator with production settings on a directory of Parquet tables.

The tables are `documents` (doc_id, text, lang, source, n_chars), `pages` (page_id, url, html),
`labels` (doc_id, quality) and `benchmark` (item_id, text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, sha2, size

from cupel.llm.decontamination import find_benchmark_items
from cupel.llm.language import fit_languages, identify_languages
from cupel.llm.main_text import extract_main_text
from cupel.llm.minmax_hashing import SimilarityConfig
from cupel.llm.near_duplicates import find_near_duplicate_groups
from cupel.llm.packing import pack_documents
from cupel.llm.quality_rules import evaluate_quality, build_language_references
from cupel.llm.quality_votes import fit_quality_model, score_quality
from cupel.llm.surrogates import replace_personal_data
from cupel.llm.token_counts import count_tokens
from cupel.llm.tokenizing import resolve_tokenizer_path
from cupel.llm.warc import PAGE_ID_HEADER, header, read_warc, with_originals, write_warc
from cupel.sources.scratch import materialize, new_scratch_path

TRAINING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2
COUNTING_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
QUALITY_THRESHOLD = 0.3
NEAR_DUPLICATE_CONFIG = SimilarityConfig(shingle_words=3, threshold=0.85)

_SURROGATE_KEY_SETTING = "spark.cupel.surrogateSecret"
_DEMO_SURROGATE_KEY = "a published key, for trial runs only"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_surrogate_key(spark: SparkSession) -> str:
    """Return `spark.cupel.surrogateSecret`, or the public demo key if it is not set.

    With the demo key, anyone can check a guessed original value against its surrogate.
    """
    return spark.conf.get(_SURROGATE_KEY_SETTING, _DEMO_SURROGATE_KEY)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, then read back, verify and summarise each record.

    A revisit record takes its payload size and digest from the record that it refers to.
    """
    pages = read_table(spark, data_dir, "pages")
    warc_dir = new_scratch_path(spark)
    write_warc(pages, warc_dir)
    records = read_warc(spark, warc_dir).select(
        header(PAGE_ID_HEADER).cast(pages.schema["page_id"].dataType).alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "record_id",
        "refers_to",
    )
    records = with_originals(
        materialize(records), "page_id", "payload_bytes", "payload_digest"
    )
    return records.select(
        "page_id",
        coalesce("original.payload_bytes", "payload_bytes").alias("payload_bytes"),
        coalesce("original.payload_digest", "payload_digest").alias("payload_digest"),
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify every document's language, holding out one of four folds from training."""
    docs = read_table(spark, data_dir, "documents")
    docs = docs.select("doc_id", _in_fold(2, of=4).alias("held_out"), "text", "lang")
    model = fit_languages(docs.where(~col("held_out")))
    return identify_languages(docs, model).drop("text", "lang")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps the document."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), NEAR_DUPLICATE_CONFIG
    )
    return groups.select(
        "doc_id", "n_shingles", "component_id", "kept", "component_size"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality rules."""
    docs = read_table(spark, data_dir, "documents")
    return evaluate_quality(
        docs.select("doc_id", "text"), build_language_references(docs)
    ).drop("text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with kNN, holding out one of five folds from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return score_quality(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymised text and the spans of its surrogates."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pseudonymised = replace_personal_data(docs, get_surrogate_key(spark))
    return pseudonymised.select(
        "doc_id", "text", size("entities").alias("n_entities"), "entities"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences and return each piece's position and checksum."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer_path = resolve_tokenizer_path(TRAINING_TOKENIZER)
    return pack_documents(docs, tokenizer_path, end_id=END_OF_DOCUMENT_ID).select(
        "doc_id",
        "piece",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds `TOKEN_LIMIT`."""
    docs = read_table(spark, data_dir, "documents")
    return count_tokens(docs, resolve_tokenizer_path(COUNTING_TOKENIZER)).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, with the matched item and its position."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_benchmark_items(docs, read_table(spark, data_dir, "benchmark")).drop(
        "text"
    )


def _in_fold(fold: int, *, of: int) -> Column:
    """Return whether the CRC32 of `doc_id` assigns a row to `fold`. A null id is in no fold."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % of).eqNullSafe(fold)
