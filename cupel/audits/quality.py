"""Data profiling for the medallion layers and data quality rules for gold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    length,
    lit,
    struct,
    when,
)

from cupel.functions import cleaning
from cupel.functions.geo import has_valid_coordinates
from cupel.functions.text import digits, is_not_blank, shape
from cupel.operators.joins import union_by_name
from cupel.operators.shares import with_share
from cupel.schemas import TRACKER_COLUMN
from cupel.sources.lake import read_table

PATTERN_COLUMNS = ("phone", "post_code", "id_value")

_UTC_OFFSET_SUFFIX_PATTERN = r"[+-][0-9]{2}:[0-9]{2}\z"


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null, empty and distinct counts, length range and most frequent value.

    Values are cast to strings before profiling.
    """
    as_strings = df.select(*(col(name).cast("string") for name in df.columns))
    values = as_strings.unpivot([], df.columns, "column_name", "value")
    all_columns = df.sparkSession.range(1).select(
        explode(lit(df.columns)).alias("column_name")
    )
    counts = union_by_name(values.groupBy("column_name", "value").count(), all_columns)
    value = col("value")
    count = col("count")
    zero = lit(0)
    most_frequent = F.min(
        when(value.isNotNull(), struct((-count).alias("rarity"), value))
    )
    return counts.groupBy("column_name").agg(
        coalesce(F.sum(when(value.isNull(), count)), zero).alias("null_count"),
        coalesce(F.sum(when(value == "", count)), zero).alias("empty_count"),
        F.count(value).alias("distinct_count"),
        F.min(length(value)).cast("long").alias("min_length"),
        F.max(length(value)).cast("long").alias("max_length"),
        most_frequent["value"].alias("top_value"),
        coalesce(-most_frequent["rarity"], zero).alias("top_count"),
    )


def find_cast_failures(bronze: DataFrame) -> DataFrame:
    """Count the bronze values that fail silver type conversion, by id, column and value."""
    names = list(cleaning.CONVERSIONS)
    failed = cleaning.with_conversions(bronze).select(
        "id",
        *(when(cleaning.unreadable(name), col(name)).alias(name) for name in names),
    )
    values = failed.unpivot("id", names, "column_name", "bad_value").where(
        "bad_value IS NOT NULL"
    )
    return values.groupBy(*values.columns).agg(F.count("*").alias("bronze_rows"))


def count_rewrites(bronze: DataFrame) -> DataFrame:
    """Count the rows changed by each silver cleaning rule, per nationality."""
    phone_digits = length(digits(col("phone")))
    rules = {
        "gender_recased": col("gender").isin(*cleaning.GENDERS),
        "email_rewritten": col("email").contains(cleaning.PLACEHOLDER_DOMAIN),
        "id_name_filled": col("id_name") == "",
        "phone_prefixed": phone_digits == cleaning.PREFIXED_PHONE_DIGITS,
        "phone_emptied": (col("phone") != "") & (phone_digits == 0),
        "offset_dropped": (
            col("dob").rlike(_UTC_OFFSET_SUFFIX_PATTERN)
            | col("registered_date").rlike(_UTC_OFFSET_SUFFIX_PATTERN)
        ),
    }
    return bronze.groupBy("nationality").agg(
        F.count("*").alias("profiles"),
        *(count_if(c).alias(name) for name, c in rules.items()),
    )


def count_value_patterns(bronze: DataFrame) -> DataFrame:
    """Count phone, post code and document number format patterns per nationality."""
    values = bronze.unpivot("nationality", PATTERN_COLUMNS, "column_name", "value")
    pattern_counts = (
        values.where(col("value").isNotNull())
        .groupBy("nationality", "column_name", shape(col("value")).alias("shape"))
        .agg(F.count("*").alias("bronze_rows"))
    )
    return with_share(pattern_counts, ["nationality", "column_name"], "bronze_rows")


def gold_quality_rules() -> dict[str, Column]:
    """Return the predicates that a gold row must satisfy, keyed by violation name.

    A predicate that evaluates to null counts as a violation.
    """
    registered_before_birth = col("registered_date") < col("dob")
    return {
        "id_format": col("id").rlike(rf"\A[0-9a-f]{{{cleaning.SHORT_ID_LENGTH}}}\z"),
        "gender_value": col("gender").isin(*cleaning.GENDERS.values()),
        "name_missing": is_not_blank(col("first_name"))
        & is_not_blank(col("last_name")),
        "email_format": col("email").rlike(r"\A[^@ ]+@[^@ ]+\z"),
        "phone_length": length(digits(col("phone"))).between(
            *cleaning.VALID_PHONE_LENGTH_RANGE
        ),
        "position_range": has_valid_coordinates(),
        "age_range": col("age").between(*cleaning.VALID_AGE_RANGE),
        "registered_before_birth": ~registered_before_birth.eqNullSafe(True),
    }


def find_rule_violations(gold: DataFrame) -> DataFrame:
    """Return one row per customer tracker and violated rule."""
    failed = (
        when(~rule.eqNullSafe(True), name)
        for name, rule in gold_quality_rules().items()
    )
    violations = gold.select(TRACKER_COLUMN, explode(array(*failed)).alias("rule_name"))
    return violations.where(col("rule_name").isNotNull())


def distinct_id_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct identity document numbers in silver."""
    return read_table(spark, data_dir, "silver_profiles").select("id_value").distinct()


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile bronze columns: null, empty and distinct counts, lengths and most frequent value."""
    return profile_columns(read_table(spark, data_dir, "bronze_profiles"))


def silver_cast_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List bronze values that fail silver type conversion so they can be fixed at the source."""
    return find_cast_failures(read_table(spark, data_dir, "bronze_profiles"))


def cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the profiles changed by each silver cleaning rule, per nationality."""
    return count_rewrites(read_table(spark, data_dir, "bronze_profiles"))


def value_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report phone, post code and document number format patterns per nationality."""
    return count_value_patterns(read_table(spark, data_dir, "bronze_profiles"))


def gold_rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the data quality rule violations for each gold row."""
    return find_rule_violations(read_table(spark, data_dir, "gold_profiles"))
