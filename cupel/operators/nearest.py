"""Exact nearest-neighbour search on the globe that scales regardless of point density.

A fixed grid compares all pairs in a dense cell. Here each point first gets an upper bound on its
nearest-neighbour distance from the adjacent points in Z-order, then searches a grid whose cells
are about that wide. Points in dense areas therefore search fine grids. Only isolated points search
coarse ones, and few of those can be near any one cell, so the total work stays linear.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lag,
    lead,
    least,
    lit,
    log,
    sequence,
    spark_partition_id,
    sqrt,
    struct,
    when,
    xxhash64,
)

from cupel.functions.geo import (
    AXES,
    EARTH_RADIUS_KM,
    chord_to_arc_km,
    unit_vector,
    z_order,
)
from cupel.operators.joins import lookup_join
from cupel.sources.scratch import materialize

_COORDINATE_COLUMNS = ("latitude", "longitude")
# Cell width shrinks by this factor at each grid level.
_REFINEMENT_FACTOR = 4
# A few micrometres on Earth. Z-order cannot distinguish points this close, so any of them is accepted.
_COINCIDENT_TOLERANCE = 1e-12


def nearest_neighbours(df: DataFrame, key: str, radius_km: float) -> DataFrame:
    """Return each row's `key`, with its `nearest` neighbour and `distance_km` if within the radius.

    `key` must be unique, and `latitude` and `longitude` must be in range.
    """
    radius_rad = radius_km / EARTH_RADIUS_KM
    grouped_df = df.groupBy(*_COORDINATE_COLUMNS).agg(
        F.min(key).alias("first"), F.max(key).alias("last")
    )
    points = materialize(
        _with_initial_candidates(grouped_df.withColumns(unit_vector()))
    )
    has_multiple_rows = col("first") != col("last")
    queries = points.where(~has_multiple_rows)

    candidates = _search_neighbours(queries, points, radius_rad).unionByName(
        queries.select("first", "guess")
    )
    best_candidates = candidates.groupBy("first").agg(F.min("guess").alias("guess"))
    distance = chord_to_arc_km(col("guess.chord"))
    search_results = best_candidates.select(
        col("first").alias(key),
        when(distance <= radius_km, col("guess.key")).alias("nearest"),
        when(distance <= radius_km, distance).alias("distance_km"),
    )

    shared_points = points.where(has_multiple_rows).select(
        *_COORDINATE_COLUMNS, "first", "last"
    )
    neighbour_key = when(col(key) == col("first"), col("last")).otherwise(col("first"))
    coincident_results = lookup_join(
        df, shared_points, _COORDINATE_COLUMNS, "inner"
    ).select(key, neighbour_key.alias("nearest"), lit(0.0).alias("distance_km"))
    return search_results.unionByName(coincident_results)


def _neighbour_struct() -> Column:
    return struct(*AXES, "first")


def _neighbour_candidate(neighbour_col: str) -> Column:
    """Return the chord distance to the point in the struct `neighbour_col`, and that point's key."""
    offsets = [col(axis) - col(neighbour_col)[axis] for axis in AXES]
    chord = sqrt(sum(offset * offset for offset in offsets))
    candidate = struct(chord.alias("chord"), col(neighbour_col)["first"].alias("key"))
    return when(col(neighbour_col).isNotNull(), candidate)


def _with_initial_candidates(points: DataFrame) -> DataFrame:
    """Add the closer of each point's Z-order neighbours as its initial candidate.

    Any other point is a valid candidate, so the window need not cross partition boundaries.
    """
    z_order_cols = dict(zip(("coarse", "fine"), z_order()))
    partitioned_df = points.withColumns(z_order_cols).repartitionByRange(*z_order_cols)
    window = Window.partitionBy("range").orderBy(*z_order_cols)
    adjacent_df = partitioned_df.withColumn("range", spark_partition_id()).withColumns(
        {
            "behind": lag(_neighbour_struct()).over(window),
            "ahead": lead(_neighbour_struct()).over(window),
        }
    )
    best_candidate = least(
        _neighbour_candidate("behind"), _neighbour_candidate("ahead")
    )
    return adjacent_df.select(*points.columns, best_candidate.alias("guess"))


def _search_neighbours(
    queries: DataFrame, points: DataFrame, radius_rad: float
) -> DataFrame:
    """Find all points within `radius_rad` of each query and no farther than its initial candidate."""
    bound = least("guess.chord", lit(radius_rad))
    queries = queries.where(bound > _COINCIDENT_TOLERANCE).select(
        "first",
        *AXES,
        bound.alias("bound"),
        floor(log(float(_REFINEMENT_FACTOR), radius_rad / bound))
        .cast("int")
        .alias("grid"),
    )
    grid_levels = [row.grid for row in queries.select("grid").distinct().collect()]
    cell_width = 2 * radius_rad / F.pow(lit(_REFINEMENT_FACTOR), "grid")

    for axis in AXES:
        cell_bounds = (
            floor((col(axis) + sign * col("bound")) / cell_width) for sign in (-1, 1)
        )
        queries = queries.withColumn(f"cell_{axis}", explode(sequence(*cell_bounds)))
    probes = queries.withColumn(
        "cell", xxhash64("grid", *(f"cell_{axis}" for axis in AXES))
    )
    grid_index = points.withColumn(
        "grid", explode(lit(grid_levels).cast("array<int>"))
    ).select(
        xxhash64("grid", *(floor(col(axis) / cell_width) for axis in AXES)).alias(
            "cell"
        ),
        _neighbour_struct().alias("other"),
    )
    # Force a sort-merge join: Spark's size estimates ignore the explode and could trigger a broadcast.
    joined_df = grid_index.join(probes.hint("merge"), "cell")
    pairs = joined_df.where(col("first") != col("other.first"))
    candidates = pairs.select(
        "first", "bound", _neighbour_candidate("other").alias("guess")
    )
    return candidates.where(col("guess.chord") <= col("bound")).drop("bound")
