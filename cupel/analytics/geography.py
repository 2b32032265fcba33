"""Geospatial customer analytics: nearest neighbours, dense regions and territory clustering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    element_at,
    explode,
    floor,
    least,
    lit,
    min_by,
    pmod,
    when,
)

from cupel.functions.geo import AXES, has_valid_coordinates, unit_vector
from cupel.operators.components import connected_components
from cupel.operators.joins import lookup_join
from cupel.operators.kmeans import fit_centroids, nearest_centroid
from cupel.operators.nearest import nearest_neighbours
from cupel.schemas import TRACKER_COLUMN
from cupel.sources.lake import read_table
from cupel.sources.scratch import materialize

NEIGHBOUR_RADIUS_KM = 2.0
CELLS_PER_DEGREE = 4
DENSE_CELL_CUSTOMERS = 2
TERRITORIES = 12

_LONGITUDE_CELL_COUNT = 360 * CELLS_PER_DEGREE
# (north, east) offsets. Edges are undirected, so only four of the eight directions are needed.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))
# A customer can be closer to another territory's centroid by at most twice this tolerance.
_CENTROID_TOLERANCE = 0.0005


def find_nearest_neighbours(
    gold: DataFrame, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Return each geolocated customer's nearest neighbour within `radius_km` and its distance."""
    neighbours = nearest_neighbours(
        gold.where(has_valid_coordinates()), TRACKER_COLUMN, radius_km
    )
    return neighbours.withColumnRenamed("nearest", "nearest_tracker")


def find_dense_regions(gold: DataFrame) -> DataFrame:
    """Return each dense grid cell with its region, a connected component of dense cells."""
    longitude = when(col("longitude") == 180, -180.0).otherwise(col("longitude"))
    by_cell = gold.where(has_valid_coordinates()).groupBy(
        floor(col("latitude") * CELLS_PER_DEGREE).cast("int").alias("cell_y"),
        floor(longitude * CELLS_PER_DEGREE).cast("int").alias("cell_x"),
    )
    cell_counts = by_cell.agg(count("*").alias("customers")).withColumn(
        "node", _cell_id()
    )
    dense_cells = materialize(
        cell_counts.where(col("customers") >= DENSE_CELL_CUSTOMERS)
    )

    neighbour_id = explode(array(*(_cell_id(*offset) for offset in _NEIGHBOUR_OFFSETS)))
    edges = dense_cells.select(col("node").alias("a"), neighbour_id.alias("b")).join(
        dense_cells.select(col("node").alias("b")), "b", "left_semi"
    )
    labelled_cells = dense_cells.join(
        connected_components(edges), "node", "left"
    ).withColumn("region", coalesce("component", "node"))
    region_stats = labelled_cells.groupBy("region").agg(
        min_by("cell_y", "node").alias("region_y"),
        min_by("cell_x", "node").alias("region_x"),
        count("*").alias("region_cells"),
        F.sum("customers").alias("region_customers"),
    )
    member_cells = labelled_cells.select("cell_y", "cell_x", "customers", "region")
    return lookup_join(member_cells, region_stats, ["region"]).drop("region")


def _cell_id(north_offset: int = 0, east_offset: int = 0) -> Column:
    """Return the id of the cell at the given offset. Ids sort by `cell_y`, then `cell_x`."""
    x_index = pmod(
        col("cell_x") + east_offset + _LONGITUDE_CELL_COUNT // 2,
        lit(_LONGITUDE_CELL_COUNT),
    )
    return ((col("cell_y") + north_offset) * _LONGITUDE_CELL_COUNT + x_index).cast(
        "long"
    )


def cluster_territories(
    gold: DataFrame, num_territories: int = TERRITORIES
) -> DataFrame:
    """Return each geolocated customer's k-means territory and its centroid on the unit sphere.

    The territories are at least as compact as `num_territories` equal-width longitude bands.
    """
    points = gold.where(has_valid_coordinates()).withColumns(unit_vector())
    longitude_band = least(
        floor((col("longitude") + 180) * num_territories / 360),
        lit(num_territories - 1),
    )
    grid_cell = floor("latitude") * 1000 + floor("longitude")
    centroids, cluster_means = fit_centroids(
        points, num_territories, longitude_band, grid_cell, _CENTROID_TOLERANCE
    )
    coordinates = (
        element_at(lit(axis_means.tolist()).cast("array<double>"), col("territory"))
        for axis_means in cluster_means.T
    )
    assignments = points.select(
        TRACKER_COLUMN, nearest_centroid(centroids).alias("territory")
    )
    return assignments.withColumns(
        {f"centre_{axis}": c for axis, c in zip(AXES, coordinates)}
    )


def nearest_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nearest neighbours within 2 km to detect shared households and duplicate accounts."""
    return find_nearest_neighbours(read_table(spark, data_dir, "gold_profiles"))


def customer_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous regions of high customer density."""
    return find_dense_regions(read_table(spark, data_dir, "gold_profiles"))


def customer_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers by location into up to twelve compact territories."""
    return cluster_territories(read_table(spark, data_dir, "gold_profiles"))
