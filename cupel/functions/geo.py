"""Geospatial column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, col, conv, cos, floor, radians, shiftright, sin

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")

_BITS_PER_KEY = 21


def has_valid_coordinates() -> Column:
    """Check that `latitude` and `longitude` are both in range. May be null if either is null."""
    return col("latitude").between(-90, 90) & col("longitude").between(-180, 180)


def unit_vector() -> dict[str, Column]:
    """Convert coordinates to a 3D unit vector, avoiding antimeridian and pole edge cases."""
    latitude = radians("latitude")
    longitude = radians("longitude")
    return {
        "x": cos(latitude) * cos(longitude),
        "y": cos(latitude) * sin(longitude),
        "z": sin(latitude),
    }


def chord_to_arc_km(chord: Column) -> Column:
    """Convert a chord length on the unit sphere to a great-circle distance in km."""
    return 2 * EARTH_RADIUS_KM * asin(chord / 2)


def z_order() -> list[Column]:
    """Return two Z-order sort keys over x, y and z that keep each octree cell contiguous."""
    grid_coords = [floor((col(axis) + 1) / 2 * (4**_BITS_PER_KEY - 1)) for axis in AXES]
    high_bits = [shiftright(coord, _BITS_PER_KEY) for coord in grid_coords]
    low_bits = [coord % 2**_BITS_PER_KEY for coord in grid_coords]
    return [_interleave_bits(*high_bits), _interleave_bits(*low_bits)]


def _interleave_bits(*coords: Column) -> Column:
    """Compute a 3D Morton code. Parsing binary digits as octal pads each bit with two zeros."""
    x, y, z = (conv(F.bin(coord), 8, 10).cast("long") for coord in coords)
    return 4 * x + 2 * y + z
