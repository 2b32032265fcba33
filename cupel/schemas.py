"""Schemas of the stored tables. Timestamps are timezone-naive and represent UTC."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BYTES = BinaryType()
DATE = DateType()
TIME = TimestampNTZType()

# The fields of a flattened profile, in column order.
PROFILE_FIELDS = (
    "id",
    "first_name",
    "last_name",
    "gender",
    "country",
    "address",
    "post_code",
    "latitude",
    "longitude",
    "timezone",
    "email",
    "username",
    "id_name",
    "id_value",
    "dob",
    "age",
    "registered_date",
    "phone",
    "picture",
    "nationality",
)
TRACKER_COLUMN = "customer_tracker"


def schema_of(**types: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_BRONZE_TYPES = {**dict.fromkeys(PROFILE_FIELDS, TEXT), "age": INT}
_SILVER_TYPES = {**_BRONZE_TYPES, "latitude": DOUBLE, "longitude": DOUBLE}

PROFILE_TEXT_SCHEMA = schema_of(**dict.fromkeys(PROFILE_FIELDS, TEXT))
BRONZE_SCHEMA = schema_of(**_BRONZE_TYPES)
SILVER_SCHEMA = schema_of(**_SILVER_TYPES)
GOLD_SCHEMA = schema_of(customer_tracker=LONG, **_SILVER_TYPES)
STAGE_SCHEMA = schema_of(
    version_id=LONG,
    raw=TEXT,
    file_path=TEXT,
    file_modification_time=TIME,
    batch_id=LONG,
)
API_RESPONSES_SCHEMA = schema_of(
    response_id=LONG, fetched_at=TIME, status_code=INT, body=TEXT
)
TOPIC_MESSAGES_SCHEMA = schema_of(
    topic_offset=LONG, topic_partition=LONG, published_at=TIME, payload=BYTES
)
OFFSET_COMMITS_SCHEMA = schema_of(
    commit_id=LONG,
    consumer_group=TEXT,
    topic_partition=LONG,
    next_offset=LONG,
    committed_at=TIME,
)
DEAD_LETTERS_SCHEMA = schema_of(
    topic_partition=LONG,
    topic_offset=LONG,
    published_at=TIME,
    reason=TEXT,
    payload=BYTES,
)
LANDING_FILES_SCHEMA = schema_of(
    version_id=LONG, file_path=TEXT, file_modification_time=TIME, file_text=TEXT
)
LOAD_HISTORY_SCHEMA = schema_of(
    load_id=LONG,
    version_id=LONG,
    file_path=TEXT,
    file_modification_time=TIME,
    pipe_name=TEXT,
    table_name=TEXT,
    last_load_time=TIME,
    load_status=TEXT,
    row_count=LONG,
    error_count=LONG,
    first_error=TEXT,
    batch_id=LONG,
)
EXPORT_RECORDS_SCHEMA = schema_of(file_name=TEXT, record_no=LONG, csv_text=TEXT)
MATCH_LABELS_SCHEMA = schema_of(
    pair_id=LONG, tracker_a=LONG, tracker_b=LONG, same_person=BOOLEAN
)

TABLE_SCHEMAS = {
    "api_responses": API_RESPONSES_SCHEMA,
    "topic_messages": TOPIC_MESSAGES_SCHEMA,
    "offset_commits": OFFSET_COMMITS_SCHEMA,
    "dead_letters": DEAD_LETTERS_SCHEMA,
    "landing_files": LANDING_FILES_SCHEMA,
    "load_history": LOAD_HISTORY_SCHEMA,
    "stage_records": STAGE_SCHEMA,
    "bronze_profiles": BRONZE_SCHEMA,
    "silver_profiles": SILVER_SCHEMA,
    "gold_profiles": GOLD_SCHEMA,
    "export_records": EXPORT_RECORDS_SCHEMA,
    "match_labels": MATCH_LABELS_SCHEMA,
}
