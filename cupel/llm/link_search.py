"""Verify and cluster near-duplicate candidates without enumerating candidate pairs.

Candidates are grouped into *tiles*, comparison blocks of bounded size. Full shingle sets are
compared within each tile, and only edges that merge two clusters are emitted.

The first pass groups nodes by `home`, the smallest node id across their buckets, and resolves
nearly all candidates. An oversized group is split into logical partitions, and its most central
nodes (anchors) are replicated to each one, so the cost of a near-duplicate cluster is linear in
its size.

The second pass compares nodes that share a bucket but are not yet known to be connected, so no edge
is missed. Nodes with too many exclusive shingles to match any other node are pruned beforehand,
which avoids quadratic cost when many texts quote the same passage. When two large comparison groups
remain, prefix filtering compares only nodes that share one of their rarest shingles, as every
matching pair must (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate
detection", 2008).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from cupel.llm.columns import with_struct_fields
from cupel.llm.minmax_hashing import SimilarityConfig
from cupel.llm.tasks import Fields, bounded_slices, make_text_udf
from cupel.operators.components import connected_components
from cupel.operators.joins import flag_known_keys, lookup_join
from cupel.sources.scratch import materialize, materialize_with_count

# Approximate node and shingle limits per logical partition. A tile spans one or two partitions.
_PART_NODES = 128
_SHINGLES_PER_PARTITION = 400_000
_ANCHORS = 8
# Two groups are compared partition by partition only if one has at most this many partitions.
_FEW_PARTS = 16

# Shingles are counted in slices of about this size. Those over the posting limit count as shared.
_SHINGLES_PER_SLICE = 100_000
_MAX_POSTINGS_PER_SHINGLE = 16
_POSTING_DTYPE = np.dtype(
    [("shingle", np.uint64), ("label", np.int64), ("node", np.int64)]
)
_SHARED_MARKER = -1


def label_linked_nodes(
    nodes: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Assign a connected component `label` to each node that shares a bucket with another node.

    `nodes` has the columns node, size, buckets and `key`, the join key into `texts`.
    """
    members = _shared_buckets(nodes)
    candidates = _with_shingle_sets(
        _assign_home_buckets(members, nodes), texts, likeness
    )
    labeled_nodes = _label_first_pass(candidates, likeness)
    remaining, num_remaining = materialize_with_count(
        _find_remaining_candidates(members, labeled_nodes, candidates, likeness)
    )
    if not num_remaining:
        return labeled_nodes.select("node", "label")

    def find_label_merges(groups: DataFrame) -> DataFrame | None:
        assignments = _plan_second_pass(
            members.join(groups, "node"), candidates, likeness
        )
        tiles = materialize(assignments).join(
            candidates.select("node", "buckets", "shingles"), "node"
        )
        return _find_components(_compare(tiles, likeness))

    groups = _assign_comparison_groups(remaining)
    min_label, max_label = (
        groups.where("is_crowd").agg(F.min("label"), F.max("label")).first()
    )
    if min_label != max_label:
        # Try to merge large clusters using one partition of each before the full comparison.
        components = find_label_merges(
            groups.where(col("part") == 0).withColumn("parts", lit(1))
        )
        labeled_nodes, groups = _relabel(
            labeled_nodes, components
        ), _assign_comparison_groups(_relabel(remaining, components))
    return _relabel(labeled_nodes, find_label_merges(groups)).select("node", "label")


def _shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return bucket, node, smallest node (`lead`) and size (`many`) for multi-node buckets."""
    members = nodes.select(explode("buckets").alias("bucket"), "node")
    bucket_stats = members.groupBy("bucket").agg(
        F.min("node").alias("lead"), count("*").alias("many")
    )
    return materialize(
        members.join(materialize(bucket_stats.where(col("many") > 1)), "bucket")
    )


def _assign_home_buckets(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Assign each candidate its `home`, primary tile (`first_tile`) and all first-pass `tiles`."""
    home_buckets = members.groupBy("node").agg(
        F.min("lead").alias("home"), F.sum("many").alias("mates")
    )
    assigned = materialize(nodes.join(home_buckets, "node"))

    anchor_slot = pmod(xxhash64("node", "home"), lit(_ANCHORS))
    anchors = (
        F.max(when(anchor_slot == slot, struct("mates", "node")))["node"]
        for slot in range(_ANCHORS)
    )
    home_stats = assigned.groupBy("home").agg(
        _num_partitions(), array(*anchors).alias("anchors")
    )
    assigned = lookup_join(
        assigned, materialize(home_stats.where(col("parts") > 1)), ["home"]
    )
    assigned = assigned.fillna({"parts": 1}).withColumn("part", _node_partition_id())

    is_anchor = array_contains("anchors", col("node")).eqNullSafe(True)
    partition_ids = when(is_anchor, _all_partition_ids("parts")).otherwise(
        array("part")
    )
    return assigned.select(
        *nodes.columns,
        "home",
        is_anchor.alias("leads"),
        xxhash64("home", "part").alias("first_tile"),
        transform(
            partition_ids, lambda partition_id: xxhash64("home", partition_id)
        ).alias("tiles"),
    )


def _with_shingle_sets(
    nodes: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    node_texts = lookup_join(texts, nodes, ["key"], "inner").dropDuplicates(["node"])
    shingle_udf = make_text_udf(
        texts.sparkSession, partial(_pack_shingle_sets, likeness), "shingles binary"
    )
    return materialize(
        with_struct_fields(node_texts, shingle_udf(col("text"))).drop("key", "text")
    )


def _label_first_pass(candidates: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return node, home, size, first_tile and a `label` shared only by connected nodes.

    Nodes linked within a tile always get the same label, so they need not be compared again.
    """
    tiles = candidates.withColumns({"tile": explode("tiles"), "label": col("node")})
    edges = materialize(_compare(tiles, likeness))
    labels = edges.groupBy(col("a").alias("node")).agg(F.min("b").alias("label"))
    labeled_nodes = candidates.select("node", "home", "size", "first_tile").join(
        labels, "node", "left"
    )
    labeled_nodes = labeled_nodes.withColumn("label", coalesce("label", "node"))
    # Only anchors appear in multiple tiles, and a cluster containing an anchor takes an anchor's
    # label, so edges between anchors are enough to merge clusters across tiles.
    anchors = candidates.where("leads").select(col("node").alias("a"))
    return materialize(
        _relabel(labeled_nodes, _find_components(edges.join(anchors, "a", "left_semi")))
    )


def _find_remaining_candidates(
    members: DataFrame,
    labeled_nodes: DataFrame,
    candidates: DataFrame,
    likeness: SimilarityConfig,
) -> DataFrame:
    """Return nodes that may have undiscovered edges, with their exclusive shingle count (`own`)."""
    bucket_stats = (
        members.join(labeled_nodes, "node")
        .groupBy("bucket")
        .agg(*_uniform_label_and_tile())
    )
    unresolved_buckets = bucket_stats.where(
        "their_label IS NULL AND their_first_tile IS NULL"
    ).select("bucket")
    pending_nodes = lookup_join(members, unresolved_buckets, ["bucket"], "left_semi")
    pending_nodes = materialize(labeled_nodes.join(pending_nodes, "node", "left_semi"))

    num_slices = math.ceil(
        (pending_nodes.agg(F.sum("size")).first()[0] or 1) / _SHINGLES_PER_SLICE
    )
    shingle_sets = pending_nodes.select("node", "label").join(
        candidates.select("node", "shingles"), "node"
    )
    postings = shingle_sets.mapInArrow(
        partial(_slice_postings, num_slices), "slice long, holdings binary"
    )
    slice_counts = postings.groupBy("slice").applyInArrow(
        _count_exclusive_shingles, "node long, own long"
    )
    node_counts = pending_nodes.join(
        slice_counts.groupBy("node").agg(F.sum("own").alias("own")), "node", "left"
    )
    return node_counts.fillna({"own": 0}).where(_may_be_linked(likeness))


def _may_be_linked(
    likeness: SimilarityConfig,
    other_exclusive: Column | int = 0,
    other_size: Column | int = 0,
) -> Column:
    """Check whether the upper bound on a node's Jaccard similarity to another meets the threshold.

    `other_exclusive` and `other_size` are lower bounds on the other node's exclusive and total
    shingle counts. Exclusive shingles are in the union of the two sets but not their intersection.
    """
    threshold = likeness.ratio
    size = col("size")
    exclusive = col("own")
    min_union_size = greatest(size + other_exclusive, exclusive + other_size)
    return (
        size - exclusive
    ) * threshold.denominator >= min_union_size * threshold.numerator


def _assign_comparison_groups(nodes: DataFrame) -> DataFrame:
    """Add each node's comparison group (`party`), partition count (`parts`) and partition (`part`).

    Within a `home`, a cluster too large for one partition is flagged `is_crowd` and gets its own
    group, so its nodes are not compared with each other again. The remaining nodes form one group.
    """
    large_clusters = (
        nodes.groupBy("home", "label").agg(_num_partitions()).where(col("parts") > 1)
    )
    group_id = xxhash64("home", when(col("is_crowd"), col("label")))
    nodes = flag_known_keys(
        nodes, large_clusters, ["home", "label"], "is_crowd"
    ).withColumn("party", group_id)
    nodes = lookup_join(nodes, nodes.groupBy("party").agg(_num_partitions()), ["party"])
    return materialize(nodes.withColumn("part", _node_partition_id()))


def _plan_second_pass(
    members: DataFrame, candidates: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Assign group members to the tiles needed to cover all remaining comparisons."""
    comparisons = materialize(_plan_comparisons(members, likeness))
    both_large = least("parts", "their_parts") > _FEW_PARTS
    assignments = _assign_comparison_tiles(comparisons.where(~both_large))
    large_group_nodes = comparisons.where(both_large).select("node", "label")
    if large_group_nodes.isEmpty():
        return assignments
    prefixes = _prefix_filter_shingles(
        candidates.join(large_group_nodes.distinct(), "node"), likeness
    )
    unresolved = _find_unresolved_members(prefixes, likeness).select(
        *prefixes.columns, col("bucket").alias("home")
    )
    return assignments.union(
        _assign_comparison_tiles(
            _plan_comparisons(_assign_comparison_groups(unresolved), likeness)
        )
    )


def _prefix_filter_shingles(nodes: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Emit a `bucket` for each shingle that could be the rarest one a node shares with a match.

    For such a pair, all of the node's rarer shingles are exclusive and are counted in `own`.
    """
    offsets = sequence(lit(1), length("shingles"), lit(8))
    unpacked = transform(offsets, lambda offset: substring("shingles", offset, 8))
    postings = nodes.select(
        "node", "label", "size", "first_tile", explode(unpacked).alias("shingle")
    )
    postings = postings.withColumn("bucket", xxhash64("shingle")).drop("shingle")
    frequency_rank = (
        row_number().over(Window.partitionBy("node").orderBy("count", "bucket")) - 1
    )
    ranked = lookup_join(
        postings, postings.groupBy("bucket").count(), ["bucket"]
    ).withColumn("own", frequency_rank)
    return materialize(
        ranked.where(_may_be_linked(likeness) & (col("count") > 1)).drop("count")
    )


def _find_unresolved_members(
    members: DataFrame, likeness: SimilarityConfig, *group_keys: Column
) -> DataFrame:
    """Pair each member with the subgroups of its bucket to which it may have an undiscovered edge.

    Subgroups are defined by `group_keys`. A subgroup is skipped if all its nodes share the member's
    label, all share its first tile, or their exclusive shingle counts or sizes rule out a match.
    """
    lower_bounds = (F.min(name).alias(f"their_{name}") for name in ("own", "size"))
    subgroups = members.groupBy("bucket", *group_keys).agg(
        *_uniform_label_and_tile(), *lower_bounds
    )
    is_resolved = expr("label <=> their_label OR first_tile <=> their_first_tile")
    may_match = _may_be_linked(likeness, col("their_own"), col("their_size"))
    return lookup_join(members, subgroups, ["bucket"], "inner").where(
        ~is_resolved & may_match
    )


def _plan_comparisons(members: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return the distinct (node, comparison group) pairs that still need to be compared."""
    group_keys = (col(name).alias(f"their_{name}") for name in ("party", "parts"))
    node_columns = ("node", "label", "party", "part", "parts")
    comparisons = _find_unresolved_members(members, likeness, *group_keys)
    return comparisons.select(*node_columns, "their_party", "their_parts").distinct()


def _assign_comparison_tiles(comparisons: DataFrame) -> DataFrame:
    """Assign each node to one tile per partition of the group it is compared with."""
    assignments = comparisons.withColumn(
        "their_part", explode(_all_partition_ids("their_parts"))
    )
    left_key = xxhash64("party", "part")
    right_key = xxhash64("their_party", "their_part")
    tile = xxhash64(least(left_key, right_key), greatest(left_key, right_key)).alias(
        "tile"
    )
    return assignments.select("node", tile, "label", lit(False).alias("leads"))


def _compare(tiles: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return enough edges from label `a` to label `b` to connect all matches within each tile."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("leads", "descending"), ("label", "ascending")])
        old_labels = tile["label"].to_numpy()
        buckets = (
            tile["buckets"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
        )
        new_labels = likeness.merge_linked(
            old_labels, _unpack_shingle_sets(tile["shingles"]), buckets
        )
        return pa.table(
            {
                "a": old_labels[old_labels != new_labels],
                "b": new_labels[old_labels != new_labels],
            }
        )

    # Tile sizes vary 100-fold; range partitioning balances tasks where hash partitioning would not.
    partitioned = tiles.select(
        "tile", "label", "leads", "buckets", "shingles"
    ).repartitionByRange("tile")
    return partitioned.groupBy("tile").applyInArrow(find_tile_edges, "a long, b long")


def _find_components(edges: DataFrame) -> DataFrame | None:
    edges, num_edges = materialize_with_count(edges)
    return materialize(connected_components(edges)) if num_edges else None


def _relabel(labeled_nodes: DataFrame, components: DataFrame | None) -> DataFrame:
    if components is None:
        return labeled_nodes
    labeled_nodes = lookup_join(
        labeled_nodes,
        components.select(col("node").alias("label"), "component"),
        ["label"],
    )
    return labeled_nodes.withColumn("label", coalesce("component", "label")).drop(
        "component"
    )


def _uniform_label_and_tile() -> Iterator[Column]:
    """Yield aggregates for a group's label and first tile, each null unless all nodes agree."""
    for name in ("label", "first_tile"):
        yield when(F.min(name) == F.max(name), F.min(name)).alias(f"their_{name}")


def _num_partitions() -> Column:
    load_factor = greatest(
        count("*") / _PART_NODES, F.sum("size") / _SHINGLES_PER_PARTITION
    )
    return least(ceil(load_factor), count("*")).alias("parts")


def _node_partition_id() -> Column:
    return pmod(xxhash64("node"), "parts")


def _all_partition_ids(parts: str) -> Column:
    return sequence(lit(0).cast("long"), col(parts) - 1)


def _pack_shingle_sets(likeness: SimilarityConfig, texts: pa.Array) -> Fields:
    return {
        "shingles": [shingles.tobytes() for shingles in likeness.shingle_sets(texts)]
    }


def _unpack_shingle_sets(packed: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(shingles, np.uint64) for shingles in packed.to_pylist()]


def _slice_postings(
    slices: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield shingle postings, compacted within each batch and sliced by shingle hash range."""
    for batch in batches:
        for chunk in map(batch.__getitem__, bounded_slices(batch["shingles"])):
            shingle_sets = _unpack_shingle_sets(chunk["shingles"])
            node_columns = (
                np.repeat(chunk[name], list(map(len, shingle_sets)))
                for name in ("label", "node")
            )
            postings = _compact_postings(
                np.rec.fromarrays(
                    [np.concatenate(shingle_sets), *node_columns], _POSTING_DTYPE
                )
            )
            slice_ids = (postings["shingle"] / 2**64 * slices).astype(np.int64)
            slice_ids, starts = np.unique(slice_ids, return_index=True)
            packed = [segment.tobytes() for segment in np.split(postings, starts[1:])]
            yield pa.record_batch({"slice": slice_ids, "holdings": packed})


def _count_exclusive_shingles(packed: pa.Table) -> pa.Table:
    postings = _compact_postings(
        np.frombuffer(b"".join(packed["holdings"].to_pylist()), _POSTING_DTYPE)
    )
    nodes, counts = np.unique(
        postings["node"][postings["label"] != _SHARED_MARKER], return_counts=True
    )
    return pa.table({"node": nodes, "own": counts})


def _compact_postings(holdings: np.ndarray) -> np.ndarray:
    """Sort postings by shingle and collapse each shared shingle to one `_SHARED_MARKER` entry.

    A shingle is exclusive, and keeps its postings, if it occurs in only a few nodes of one label.
    """
    holdings = holdings[np.argsort(holdings["shingle"])]
    _, starts, counts = np.unique(
        holdings["shingle"], return_index=True, return_counts=True
    )
    min_labels, max_labels = (
        ufunc.reduceat(holdings["label"], starts) for ufunc in (np.minimum, np.maximum)
    )
    is_exclusive = (
        (min_labels == max_labels)
        & (min_labels != _SHARED_MARKER)
        & (counts <= _MAX_POSTINGS_PER_SHINGLE)
    )
    holdings["label"][starts[~is_exclusive]] = _SHARED_MARKER
    keep_mask = np.repeat(is_exclusive, counts)
    keep_mask[starts] = True
    return holdings[keep_mask]
