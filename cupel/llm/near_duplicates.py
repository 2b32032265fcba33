"""Group near-duplicate documents using banded min-max hashing and exact verification.

1. One scan computes a signature for every text. Texts with identical shingle sets collapse into
   one *node*, so exact duplicates add no further cost.
2. Nodes that share a bucket in any band are candidates. Only their texts are read again.
3. `cupel.llm.link_search` verifies candidates on the full sets and finds connected components.
"""

from __future__ import annotations

from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from cupel.llm.columns import (
    named,
    unique_column_name,
    sanitize_text,
    with_struct_fields,
)
from cupel.llm.link_search import label_linked_nodes
from cupel.llm.minmax_hashing import SimilarityConfig
from cupel.llm.tasks import Fields, make_text_udf
from cupel.operators.joins import lookup_join
from cupel.sources.scratch import materialize


def find_near_duplicate_groups(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, n_shingles, component_id, component_size and kept for each row of `docs`.

    Each connected component of near duplicates is identified by its smallest id, and `kept` flags
    the rows with that id. A text that is null or has no words has no shingles and matches nothing.
    Rows are distinguished by their text, so repeated rows count as duplicates and one id may appear
    in several components. Null ids sort last. Other columns are ignored.
    """
    rows = _assign_components(docs, likeness, id_column, text_column)
    component_id = coalesce("keeper.key.id", "key.id")
    return rows.select(
        col("key.id").alias(id_column),
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        coalesce("component_size", lit(1)).alias("component_size"),
        col("key.id").eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per component, choosing the smallest id. Columns are unchanged."""
    rows = _assign_components(docs, likeness, id_column, text_column).where(
        col("component_size") > 1
    )
    key_counts = rows.groupBy(
        "key", (col("key") == col("keeper.key")).alias("is_kept")
    ).count()
    key_counts = materialize(key_counts.where(~col("is_kept") | (col("count") > 1)))

    key = unique_column_name(docs, "key")
    keyed = docs.withColumn(key, _row_key(id_column, text_column))
    deduped = lookup_join(
        keyed, key_counts.select(col("key").alias(key)), [key], "left_anti"
    )
    repeated = key_counts.where("is_kept").select(col("key").alias(key))
    if not repeated.isEmpty():
        deduped = deduped.union(
            lookup_join(keyed, repeated, [key], "left_semi").dropDuplicates([key])
        )
    return deduped.drop(key)


def _row_key(id_column: str, text_column: str) -> Column:
    """Build a join key from the id and text hash, since ids may be duplicated or null."""
    text_hash = xxhash64(named(text_column))
    return struct(named(id_column).alias("id"), text_hash.alias("text"))


def _assign_components(
    docs: DataFrame, likeness: SimilarityConfig, id_column: str, text_column: str
) -> DataFrame:
    """Return each row's key and size, plus its component's size and `keeper` if it has duplicates."""
    texts = docs.select(
        _row_key(id_column, text_column).alias("key"),
        sanitize_text(text_column).alias("text"),
    )
    schema = "size long, digest binary, buckets array<long>"
    signature_udf = make_text_udf(
        docs.sparkSession, partial(_compute_signatures, likeness), schema
    )
    rows = materialize(
        with_struct_fields(texts, signature_udf(col("text"))).drop("text")
    )

    sort_key = struct(col("key.id").isNull().alias("lacks_id"), "key")
    nodes = rows.where(col("size") > 0).groupBy("digest", "size")
    nodes = nodes.agg(
        F.min(sort_key).alias("keeper"),
        count("*").alias("copies"),
        first("buckets").alias("buckets"),
    )
    nodes = materialize(nodes.withColumn("node", monotonically_increasing_id()))

    signatures = nodes.select("node", "size", "buckets", "keeper.key")
    labels = label_linked_nodes(signatures, texts, likeness)
    labeled = nodes.drop("buckets").join(labels, "node", "left")
    labeled = labeled.where(col("label").isNotNull() | (col("copies") > 1))
    labeled = materialize(labeled.withColumn("label", coalesce("label", "node")))
    components = labeled.groupBy("label").agg(
        F.min("keeper").alias("keeper"), F.sum("copies").alias("component_size")
    )
    assignments = lookup_join(labeled.select("digest", "label"), components, ["label"])
    return lookup_join(rows.drop("buckets"), assignments, ["digest"])


def _compute_signatures(likeness: SimilarityConfig, texts: pa.Array) -> Fields:
    sets = list(likeness.shingle_sets(texts))
    return {
        "size": [len(shingles) for shingles in sets],
        "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
        "buckets": [likeness.buckets(shingles) for shingles in sets],
    }
