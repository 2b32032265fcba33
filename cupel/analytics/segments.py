"""Segment gold customers by location, nationality, age and registration month."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    grouping,
    lit,
    substring,
    when,
)

from cupel.functions.cleaning import NO_DOCUMENT, VALID_AGE_RANGE
from cupel.functions.places import AREA_COLUMNS, area_names
from cupel.operators.joins import union_by_name
from cupel.operators.shares import stratified_sample, with_share
from cupel.schemas import TRACKER_COLUMN
from cupel.sources.lake import read_table

SAMPLE_FRACTION = Fraction(1, 100)
AGE_BAND_YEARS = 10


def count_by_location(gold: DataFrame) -> DataFrame:
    """Roll up customer count and mean age by country, state and city, with a grand total."""
    customers = gold.withColumns(area_names()).select(
        *AREA_COLUMNS, TRACKER_COLUMN, "age"
    )
    # A rollup of empty input has no grand total, so add an all-null row that the aggregates ignore.
    padded = union_by_name(customers, gold.sparkSession.range(1).drop("id"))
    area_level = (
        when(grouping("country_name") == 1, "all")
        .when(grouping("state_name") == 1, "country")
        .when(grouping("city_name") == 1, "state")
        .otherwise("city")
    )
    area_stats = padded.rollup(*AREA_COLUMNS).agg(
        area_level.alias("area_level"),
        count(TRACKER_COLUMN).alias("customers"),
        avg("age").alias("mean_age"),
    )
    return area_stats.where("customers > 0 OR area_level = 'all'").select(
        "area_level", *AREA_COLUMNS, "customers", "mean_age"
    )


def count_demographics(gold: DataFrame) -> DataFrame:
    """Count customers by nationality, gender and age band, with their share of the nationality."""
    age = col("age")
    age_band = when(age.between(*VALID_AGE_RANGE), age - age % AGE_BAND_YEARS).alias(
        "age_band"
    )
    has_document = ~col("id_name").isin("", NO_DOCUMENT) & (col("id_value") != "")
    segment_counts = gold.groupBy("nationality", "gender", age_band).agg(
        count("*").alias("customers"), count_if(has_document).alias("with_document")
    )
    return with_share(segment_counts, ["nationality"], "customers")


def count_registrations(gold: DataFrame) -> DataFrame:
    """Count registrations by nationality and month. Windows run over the monthly aggregates."""
    month = substring("registered_date", 1, 7)
    monthly_counts = (
        gold.where(month.rlike(r"\A[0-9]{4}-(0[1-9]|1[0-2])"))
        .groupBy("nationality", month.alias("signup_month"))
        .agg(count("*").alias("registrations"))
    )
    month_number = expr("int(left(signup_month, 4)) * 12 + int(right(signup_month, 2))")
    month_window = Window.partitionBy("nationality").orderBy("month_number")
    prior_year_count = F.sum("registrations").over(month_window.rangeBetween(-12, -12))
    return monthly_counts.withColumn("month_number", month_number).select(
        *monthly_counts.columns,
        F.sum("registrations").over(month_window).alias("running_total"),
        coalesce(prior_year_count, lit(0)).alias("year_before"),
    )


def customers_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by city, state and country, with subtotals."""
    return count_by_location(read_table(spark, data_dir, "gold_profiles"))


def customer_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer counts and identity document coverage by nationality, gender and age band."""
    return count_demographics(read_table(spark, data_dir, "gold_profiles"))


def registration_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly registrations per nationality, with running totals and prior-year counts."""
    return count_registrations(read_table(spark, data_dir, "gold_profiles"))


def gold_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 1% sample, stratified by nationality, for manual review."""
    gold = read_table(spark, data_dir, "gold_profiles")
    return stratified_sample(gold, ["nationality"], TRACKER_COLUMN, SAMPLE_FRACTION)
