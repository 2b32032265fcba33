"""Rank profiles using unsupervised, histogram-based anomaly detection.

A row's score increases for each feature value that is much rarer than the mode within its context
(such as country), and for each supposedly personal value shared with many other rows. Scores are
in bits: each additional bit means a value is twice as rare, or shared by twice as many rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    floor,
    length,
    lit,
    log,
    log2,
    posexplode,
    regexp_replace,
    rint,
    sort_array,
    struct,
    substring,
    substring_index,
    when,
    xxhash64,
    zip_with,
)

from cupel.functions.cleaning import decimal_number
from cupel.functions.fingerprints import row_fingerprint
from cupel.functions.text import shape
from cupel.operators.joins import lookup_join
from cupel.operators.numbering import number_rows
from cupel.schemas import BRONZE_SCHEMA
from cupel.sources.lake import read_table
from cupel.sources.scratch import materialize

# Values up to eight times rarer than the mode are normal variation and score zero.
_SURPRISAL_THRESHOLD_BITS = 3
_FEATURE_VALUE_KEYS = ["trait", "context", "pattern"]


@dataclass(frozen=True)
class ProfileFeature:
    """A feature used for scoring. `personal` features are anomalous when common, not when rare."""

    value: Column
    given: Column | None = None
    personal: bool = False


def profile_features() -> dict[str, ProfileFeature]:
    """Return the features of a bronze row, keyed by the name reported in `reasons`."""
    country = substring_index("country", ",", 1)
    birth_year, registration_year = (
        substring(n, 1, 4).try_cast("long") for n in ("dob", "registered_date")
    )
    grid_cell = (
        rint(decimal_number(col(name)) / 15) for name in ("latitude", "longitude")
    )
    text_columns = ("first_name", "last_name", "address", "email", "username")
    return {
        **{
            f"{name} format": ProfileFeature(_text_pattern(col(name)))
            for name in text_columns
        },
        **{
            f"{name} format": ProfileFeature(shape(col(name)))
            for name in ("dob", "registered_date")
        },
        "id format": ProfileFeature(regexp_replace("id", "[0-9a-f]{4}", "x")),
        "picture length": ProfileFeature(floor(log(8.0, length("picture") + 1))),
        "gender": ProfileFeature(col("gender")),
        "country": ProfileFeature(country),
        "nationality": ProfileFeature(col("nationality")),
        "age": ProfileFeature(floor(col("age") / 20)),
        "age for birth year": ProfileFeature(birth_year + col("age")),
        "age at registration": ProfileFeature(
            floor((registration_year - birth_year) / 20)
        ),
        "position for country": ProfileFeature(
            concat_ws(" ", *grid_cell), given=country
        ),
        "phone for country": ProfileFeature(shape(col("phone")), given=country),
        "post code for country": ProfileFeature(shape(col("post_code")), given=country),
        "document for nationality": ProfileFeature(
            col("id_name"), given=col("nationality")
        ),
        "number for document": ProfileFeature(
            shape(col("id_value")), given=col("id_name")
        ),
        **{
            f"shared {n}": ProfileFeature(col(n), personal=True)
            for n in ("email", "username", "dob")
        },
    }


def _text_pattern(text: Column) -> Column:
    """Replace each run of letters (in any script) with A and each run of ASCII digits with 9."""
    return regexp_replace(regexp_replace(text, r"[\p{L}\p{M}]+", "A"), "[0-9]+", "9")


def score_profiles(bronze: DataFrame) -> DataFrame:
    """Score each distinct bronze row and list the contributing features. Highest scores rank first."""
    features = profile_features()
    profiles = materialize(_extract_features(bronze, features))
    exploded = posexplode("traits").alias("trait", "seen")
    feature_values = profiles.select("fingerprint", exploded).select(
        "fingerprint", "trait", "seen.*"
    )
    anomalies = lookup_join(
        feature_values,
        _find_anomalous_values(feature_values, features),
        _FEATURE_VALUE_KEYS,
        "inner",
    )

    reason = struct("bits", lit(list(features))[col("trait")].alias("name"))
    reasons = sort_array(collect_list(reason), asc=False)
    anomaly_scores = anomalies.groupBy("fingerprint").agg(
        aggregate(reasons["bits"], lit(0.0), lambda acc, x: acc + x).alias(
            "anomaly_score"
        ),
        array_join(reasons["name"], ", ").alias("reasons"),
    )
    scored_df = profiles.drop("traits").join(anomaly_scores, "fingerprint", "left")
    scored_df = scored_df.fillna({"anomaly_score": 0.0, "reasons": ""})
    ranked_df = number_rows(
        scored_df, [desc("anomaly_score"), "fingerprint"], "anomaly_rank"
    )
    return ranked_df.select("anomaly_rank", *scored_df.drop("fingerprint").columns)


def _find_anomalous_values(
    feature_values: DataFrame, features: dict[str, ProfileFeature]
) -> DataFrame:
    """Return anomalous feature values with their `bits` score, using exact counts over all rows."""
    is_personal = lit([feature.personal for feature in features.values()])[col("trait")]
    counts = (
        feature_values.dropna(subset="pattern").groupBy(*_FEATURE_VALUE_KEYS).count()
    )
    counts = materialize(
        counts.where(~is_personal | (col("count") > 2**_SURPRISAL_THRESHOLD_BITS))
    )
    mode_counts = counts.groupBy("context").agg(F.max("count").alias("usual"))
    ratio = when(is_personal, col("count")).otherwise(col("usual") / col("count"))
    scored_df = lookup_join(counts, mode_counts, ["context"]).withColumn(
        "bits", log2(ratio) - _SURPRISAL_THRESHOLD_BITS
    )
    return materialize(
        scored_df.where(col("bits") > 0).select(*_FEATURE_VALUE_KEYS, "bits")
    )


def _extract_features(
    bronze: DataFrame, features: dict[str, ProfileFeature]
) -> DataFrame:
    """Compute hashed features, deduplicating rows so a resent fake profile cannot look normal."""
    contexts, patterns = [], []
    for name, feature in features.items():
        contexts.append(xxhash64(lit(name), lit(feature.given)))
        pattern = xxhash64(feature.value)
        patterns.append(
            when(feature.value != "", pattern) if feature.personal else pattern
        )
    hashed_features = zip_with(
        array(*contexts),
        array(*patterns),
        lambda context, pattern: struct(
            context.alias("context"), pattern.alias("pattern")
        ),
    )
    distinct_df = bronze.groupBy(*BRONZE_SCHEMA.names).agg(
        count("*").alias("bronze_rows")
    )
    return distinct_df.select(
        row_fingerprint(BRONZE_SCHEMA).alias("fingerprint"),
        "id",
        "username",
        "bronze_rows",
        hashed_features.alias("traits"),
    )


def profile_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank bronze profiles by anomaly score to surface fake, test or corrupt records."""
    return score_profiles(read_table(spark, data_dir, "bronze_profiles"))
