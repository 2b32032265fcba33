"""Row-level rules as DuckDB SQL fragments, shared by the `plain_sql` modules.

Those modules are simple reference implementations of each query and are not meant to scale. Tests
compare the Spark jobs against them, so they share only column names with the jobs.
"""

from __future__ import annotations

from collections.abc import Iterable

from cupel.schemas import PROFILE_FIELDS

PROFILE_COLUMNS = ", ".join(PROFILE_FIELDS)
NUMBER_FIELDS = ("latitude", "longitude", "age")


def render_for_each(
    template: str, names: Iterable[str] = PROFILE_FIELDS, separator: str = ", "
) -> str:
    """Render the template once per name, replacing each `@` with it, and join the results."""
    return separator.join(template.replace("@", name) for name in names)


def is_json(text: str) -> str:
    """Validate strict JSON. DuckDB alone allows trailing commas, NaN, Infinity and duplicate keys."""
    without_strings = rf"""regexp_replace({text}, '"(?:[^"\\]|\\.)*"', '""', 'g')"""
    object_keys = f"json_keys('[' || {text} || ']', '$..*')"
    return rf"""(CASE WHEN json_valid({text}) THEN
        NOT regexp_matches({without_strings}, '(?i),\s*[\]}}]|nan|inf')
        AND list_bool_and([len(k) = len(list_distinct(k)) FOR k IN {object_keys}])
    ELSE false END)"""


def document(text: str) -> str:
    """Build SQL that returns the text if it is a strict JSON object, or null otherwise."""
    return rf"CASE WHEN {is_json(text)} AND regexp_matches({text}, '^\s*\{{') THEN {text} END"


def with_profile_fields(relation: str, json_col: str) -> str:
    """Build a query that adds the validated `json_col` as `doc` and its profile fields as text."""
    fields = render_for_each("doc ->> '$.@' AS @")
    return f"SELECT *, {fields} FROM (SELECT *, {document(json_col)} AS doc FROM {relation})"


def decimal_number(text: str) -> str:
    pattern = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN CAST({text} AS DOUBLE) END"


def wall_clock_minute(text: str) -> str:
    hour_minute_pattern = "([01][0-9]|2[0-3]):[0-5][0-9]"
    pattern = rf"\d\d\d\d-\d\d-\d\dT{hour_minute_pattern}:[0-5]\d(\.\d+)?(Z|[+-]{hour_minute_pattern})?"
    return f"""CASE WHEN regexp_full_match({text}, '{pattern}')
        AND TRY_CAST({text}[1:10] AS DATE) IS NOT NULL THEN replace({text}[1:16], 'T', ' ') END"""


def digits(text: str) -> str:
    return f"regexp_replace({text}, '[^0-9]', '', 'g')"


def normalize_text(text: str) -> str:
    letters = "abcdefghijklmnopqrstuvwxyz"
    return f"translate(trim({text}, ' '), '{letters.upper()}', '{letters}')"


CONVERSION_EXPRESSIONS = {
    "latitude": decimal_number("latitude"),
    "longitude": decimal_number("longitude"),
    "dob": wall_clock_minute("dob"),
    "registered_date": wall_clock_minute("registered_date"),
}
IS_CLEANABLE = " AND ".join(
    f"({name} IS NULL OR {expr} IS NOT NULL)"
    for name, expr in CONVERSION_EXPRESSIONS.items()
)


def select_cleaned(bronze_relation: str, no_document: str = "'NULL'") -> str:
    """Build a query that applies the silver rules, dropping bronze rows that fail conversion."""
    phone_digits = digits("phone")
    return f"""
    SELECT * REPLACE (
        id[1:5] AS id,
        CASE gender WHEN 'male' THEN 'Male' WHEN 'female' THEN 'Female' ELSE gender END AS gender,
        replace(email, 'example.com', 'yahoo.com') AS email,
        if(id_name = '', {no_document}, id_name) AS id_name,
        if(length({phone_digits}) = 10, '+1', '') || {phone_digits} AS phone,
        {", ".join(f"{expr} AS {name}" for name, expr in CONVERSION_EXPRESSIONS.items())}
    )
    FROM (SELECT * FROM {bronze_relation} WHERE {IS_CLEANABLE})
    """


# Staged records with their JSON fields extracted as text.
STAGED = with_profile_fields("stage_records", "raw")

# Staged records with the bronze columns and a `bad_age` flag.
EXTRACTED = rf"""
SELECT * EXCLUDE (years) REPLACE (years AS age), age IS NOT NULL AND years IS NULL AS bad_age
FROM (
    SELECT *, CASE
        WHEN json_type(doc, '$.age') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            OR regexp_full_match(age, '[+-]?[0-9]+(\.[0-9]+)?')
        THEN TRY_CAST(round(CAST(age AS DOUBLE)) AS INTEGER)
    END AS years
    FROM ({STAGED})
)
"""

# Deduplicated messages with their decoded text, fields and landing path, if they can be landed.
_DECODED = "(SELECT DISTINCT *, try(decode(payload)) AS text FROM topic_messages)"
MESSAGES = f"""
SELECT *, CASE WHEN json_exists(doc, '$.username')
    THEN 'customer_details/' || coalesce(username, 'None') || '.json' END AS file_path
FROM ({with_profile_fields(_DECODED, "text")})
"""
LATEST_MESSAGE_ORDER = "published_at DESC, topic_partition DESC, topic_offset DESC"

PROFILE_FILES = (
    "SELECT * FROM landing_files WHERE starts_with(file_path, 'customer_details/')"
)
CURRENT_FILES = f"""
{PROFILE_FILES}
QUALIFY row_number() OVER (
    PARTITION BY file_path ORDER BY file_modification_time DESC, version_id DESC
) = 1
"""
STAGE_ATTEMPTS = (
    "SELECT * FROM load_history WHERE table_name = 'customer_details_json_stage'"
)
LOADED_VERSIONS = (
    f"SELECT version_id FROM ({STAGE_ATTEMPTS}) WHERE load_status = 'Loaded'"
)
LOAD_STATUS = f"if({is_json('file_text')}, 'Loaded', 'Load failed')"
