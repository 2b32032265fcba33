"""From raw documents to packed training sequences.

Usage: spark-submit corpus_pipeline.py TABLES OUTPUT

Each stage takes the previous stage's output and the input table directory. All stages except the
last preserve the input columns. The first stage drops null and empty texts and the second drops
duplicate rows, but every stage handles such rows, as well as an empty DataFrame.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from cupel.llm.columns import unique_column_name
from cupel.llm.decontamination import drop_contaminated
from cupel.llm.near_duplicates import drop_near_duplicates
from cupel.llm.packing import assemble_sequences, pack_documents
from cupel.llm.quality_rules import keep_good_quality, build_language_references
from cupel.llm.queries import (
    END_OF_DOCUMENT_ID,
    TRAINING_TOKENIZER,
    read_table,
    get_surrogate_key,
)
from cupel.llm.surrogates import replace_personal_data
from cupel.llm.tokenizing import resolve_tokenizer_path
from cupel.session import build_session
from cupel.sources.scratch import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that resemble prose in one of the corpus languages."""
    return keep_good_quality(docs, build_language_references(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents using five-word shingles and a similarity threshold of 0.8."""
    return drop_near_duplicates(docs)


def remove_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogates and recompute `n_chars`, if present, for modified texts."""
    spans_column = unique_column_name(docs, "entities")
    pseudonymized = replace_personal_data(
        docs, get_surrogate_key(spark), spans_column=spans_column
    )
    if "n_chars" in docs.columns:
        n_chars = when(size(spans_column) > 0, length("text")).otherwise(col("n_chars"))
        pseudonymized = pseudonymized.withColumn("n_chars", n_chars)
    return pseudonymized.drop(spans_column)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into token id chunks, each with its position in a 1,024-token sequence."""
    return pack_documents(
        docs, resolve_tokenizer_path(TRAINING_TOKENIZER), end_id=END_OF_DOCUMENT_ID
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_items),
    ("pii", pseudonymize),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each result as Parquet to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args(argv)
    assemble_sequences(run(build_session(), args.tables)).write.parquet(args.output)


if __name__ == "__main__":
    main()
