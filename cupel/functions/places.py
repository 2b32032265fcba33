"""Parsing of a profile's composite `country` field."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, nullif, split

from cupel.functions.responses import NULL_PLACEHOLDER

AREA_COLUMNS = ("country_name", "state_name", "city_name")


def area_names() -> dict[str, Column]:
    """Extract country, state and city, or null where unknown. Commas in city names are kept."""
    parts = split("country", ", ", len(AREA_COLUMNS))
    return {
        name: nullif(get(parts, index), lit(NULL_PLACEHOLDER))
        for index, name in enumerate(AREA_COLUMNS)
    }


def country_name() -> Column:
    return area_names()["country_name"]
