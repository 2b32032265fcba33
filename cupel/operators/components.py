"""Connected components by iterative graph contraction.

In each iteration, every task computes the components of its local edges, and each node is assigned
the lowest-ranked candidate leader across all tasks. The graph of leaders is the input to the next
iteration. Ranks are re-randomized each time, so even a single long chain shrinks by a constant
factor (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, min_by

from cupel.operators.joins import lookup_join
from cupel.sources.scratch import materialize

# Maximum number of Arrow batches of edges that a task buffers in memory.
_MAX_BUFFERED_BATCHES = 200

_Batches = Iterator[pd.DataFrame]


def connected_components(edges: DataFrame) -> DataFrame:
    """Return node, component and component_size for edges given as long columns `a` and `b`.

    The component ID is its smallest node ID. Nodes with no edge to another node are omitted.
    """
    edges = _normalize_edges(edges)
    leader_mappings = []
    while not leader_mappings or not edges.isEmpty():
        leaders = _choose_leaders(edges, seed=len(leader_mappings))
        edges = _normalize_edges(
            _map_to_leaders(_map_to_leaders(edges, "a", leaders), "b", leaders)
        )
        leader_mappings.append(leaders)

    roots = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        roots = materialize(_map_to_leaders(leaders, "leader", roots))
    components = roots.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("component_size")
    )
    return lookup_join(roots, components, ["leader"], "inner").drop("leader")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered_edges = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize(ordered_edges.where(col("a") != col("b")).distinct())


def _map_to_leaders(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in `column` with its leader, if it has one."""
    lookup_df = leaders.select(col("node").alias(column), col("leader").alias("_next"))
    mapped_df = lookup_join(df, lookup_df, [column]).withColumn(
        column, coalesce("_next", column)
    )
    return mapped_df.drop("_next")


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    candidates = edges.mapInPandas(
        _make_local_leader_finder(seed), "node long, leader long, rank long"
    )
    return materialize(
        candidates.groupBy("node").agg(min_by("leader", "rank").alias("leader"))
    )


def _make_local_leader_finder(seed: int) -> Callable[[_Batches], _Batches]:
    """Build the per-partition closure. It is pickled by value, so executors need not import cupel."""

    def find_local_leaders(batches: _Batches) -> _Batches:
        while buffered_batches := list(islice(batches, _MAX_BUFFERED_BATCHES)):
            endpoints = pd.concat(buffered_batches).to_numpy().ravel()
            hashes = pd.util.hash_array(pd.util.hash_array(endpoints) + np.uint64(seed))
            ranks, first_indices, inverse_indices = np.unique(
                hashes.view(np.int64), return_index=True, return_inverse=True
            )
            pairs = inverse_indices.reshape(-1, 2)
            root = np.arange(len(ranks))
            while len(pairs):
                np.minimum.at(root, pairs.max(axis=1), pairs.min(axis=1))
                while not np.array_equal(root[root], root):
                    root = root[root]
                pairs = root[pairs]
                pairs = pairs[pairs[:, 0] != pairs[:, 1]]
            nodes = endpoints[first_indices]
            yield pd.DataFrame(
                {"node": nodes, "leader": nodes[root], "rank": ranks[root]}
            )

    return find_local_leaders
