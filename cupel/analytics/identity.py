"""Identity resolution for gold accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    max_by,
    posexplode,
    when,
)

from cupel.functions.identifiers import birth_date, identifiers
from cupel.functions.text import normalize_text
from cupel.operators.components import connected_components
from cupel.operators.edit_distance import find_closest_earlier_texts
from cupel.operators.joins import lookup_join
from cupel.schemas import LONG, TEXT, TRACKER_COLUMN, schema_of
from cupel.sources.lake import Lake, read_table, create_scratch_lake
from cupel.sources.tables import Table

MERGED_COLUMNS = ("first_name", "last_name", "email", "phone", "nationality")
PERSON_MAP_SCHEMA = schema_of(customer_tracker=LONG, person_tracker=LONG)
PERSONS_SCHEMA = schema_of(
    person_tracker=LONG,
    accounts=LONG,
    **dict.fromkeys(MERGED_COLUMNS, TEXT),
    first_registered=TEXT,
)


def find_fuzzy_name_matches(gold: DataFrame) -> DataFrame:
    """Find each customer's closest earlier match by name edit distance, blocking on birth date."""
    candidates = gold.where(
        "first_name != '' AND last_name != '' AND dob != ''"
    ).select(
        birth_date().alias("block"),
        concat_ws(
            " ", normalize_text(col("first_name")), normalize_text(col("last_name"))
        ).alias("text"),
        col(TRACKER_COLUMN).alias("rank"),
    )
    return find_closest_earlier_texts(candidates).toDF(
        TRACKER_COLUMN, "match_tracker", "name_distance"
    )


def link_accounts(gold: DataFrame, within: Column | None = None) -> DataFrame:
    """Return each tracker with the minimum tracker and size of its group of linked accounts.

    Accounts are linked transitively through shared identifiers. If `within` is given, they must
    also share a non-null value for it. Each account is connected only to the lowest tracker with
    the same identifier, so the edge count per identifier is linear rather than quadratic.
    """
    scope = lit("") if within is None else within
    exploded_identifiers = posexplode(array(*identifiers().values())).alias(
        "kind", "value"
    )
    account_identifiers = gold.select(
        col(TRACKER_COLUMN).alias("b"), scope.alias("scope"), exploded_identifiers
    ).dropna()
    join_keys = ["scope", "kind", "value"]
    identifier_stats = account_identifiers.groupBy(*join_keys).agg(
        F.min("b").alias("a"), count("*").alias("holders")
    )
    edges = lookup_join(
        account_identifiers,
        identifier_stats.where(col("holders") > 1),
        join_keys,
        "inner",
    )
    components = connected_components(edges).withColumnRenamed("node", TRACKER_COLUMN)
    return gold.join(components, TRACKER_COLUMN, "left").select(
        TRACKER_COLUMN,
        coalesce("component", TRACKER_COLUMN).alias("group_tracker"),
        coalesce("component_size", lit(1)).alias("group_size"),
    )


def merge_accounts(accounts: DataFrame) -> DataFrame:
    """Merge accounts by `person_tracker`, keeping the latest non-empty value of each column."""
    latest_values = (
        max_by(name, when(col(name) != "", col(TRACKER_COLUMN))).alias(name)
        for name in MERGED_COLUMNS
    )
    return accounts.groupBy("person_tracker").agg(
        count("*").alias("accounts"),
        *latest_values,
        F.min("registered_date").alias("first_registered"),
    )


def rebuild_persons(lake: Lake) -> Table:
    """Overwrite the tracker-to-person mapping and the merged `persons` table.

    Accounts must also match on birth date, since households share phones and email addresses.
    """
    gold = lake.gold.read()
    person_map = lake.table("person_map", PERSON_MAP_SCHEMA)
    persons = lake.table("persons", PERSONS_SCHEMA)
    account_groups = link_accounts(gold, within=birth_date())
    person_map.replace(
        account_groups.select(
            TRACKER_COLUMN, col("group_tracker").alias("person_tracker")
        )
    )
    persons.replace(merge_accounts(gold.join(person_map.read(), TRACKER_COLUMN)))
    return persons


def similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate registrations: same birth date and name edit distance of at most 2."""
    return find_fuzzy_name_matches(read_table(spark, data_dir, "gold_profiles"))


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts transitively linked by shared emails, phones or identity documents."""
    return link_accounts(read_table(spark, data_dir, "gold_profiles"))


def golden_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each person's accounts into a golden record with the latest non-empty values."""
    return rebuild_persons(create_scratch_lake(spark, data_dir, "gold_profiles")).read()
