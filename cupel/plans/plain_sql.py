"""DuckDB SQL equivalents of the load, export and repair results, queried from the stored tables."""

from __future__ import annotations

from cupel.functions.plain_sql import (
    CONVERSION_EXPRESSIONS,
    CURRENT_FILES,
    EXTRACTED,
    IS_CLEANABLE,
    LOAD_STATUS,
    LOADED_VERSIONS,
    MESSAGES,
    NUMBER_FIELDS,
    PROFILE_COLUMNS,
    STAGE_ATTEMPTS,
    STAGED,
    select_cleaned,
    decimal_number,
    document,
    render_for_each,
    is_json,
    with_profile_fields,
)
from cupel.schemas import GOLD_SCHEMA, PROFILE_FIELDS

_TEXT_FIELDS = [name for name in PROFILE_FIELDS if name not in NUMBER_FIELDS]
_TRACKER_ORDER = f"id, username, email, {PROFILE_COLUMNS}"
_OLDEST_FIRST = "file_modification_time, version_id, raw"
_NEWEST_FIRST = "file_modification_time DESC, version_id DESC, raw DESC"
_MAX_TRACKER = "(SELECT coalesce(max(customer_tracker), 0) FROM gold_profiles)"
_EXPORTED_TEXT_COLUMNS = render_for_each(r"nullif(@, '\N') AS @", _TEXT_FIELDS)


def _assign_trackers(
    source: str, offset: str = "0", order: str = _TRACKER_ORDER
) -> str:
    row_number = f"row_number() OVER (ORDER BY {order})"
    return f"SELECT {offset} + {row_number} AS customer_tracker, * FROM {source}"


def _select_pending(source: str, target: str) -> str:
    return f"SELECT * FROM {source} WHERE id NOT IN (SELECT id FROM {target})"


def _profiles_equal(left: str, right: str) -> str:
    return render_for_each(
        f"{left}.@ IS NOT DISTINCT FROM {right}.@", separator=" AND "
    )


def select_new_gold_rows(bronze: str) -> str:
    """Build a query for the rows appended to gold when silver and gold are loaded from `bronze`."""
    new_silver_rows = _select_pending(f"({select_cleaned(bronze)})", "silver_profiles")
    silver = f"(FROM silver_profiles UNION ALL {new_silver_rows})"
    return _assign_trackers(
        f"({_select_pending(silver, 'gold_profiles')})", _MAX_TRACKER
    )


# Ingestion: API to staging

_LEAF_FIELDS = """[
    'login.uuid', 'name.first', 'name.last', 'gender', 'location.country', 'location.state',
    'location.city', 'location.street.number', 'location.street.name', 'location.postcode',
    'location.coordinates.latitude', 'location.coordinates.longitude', 'location.timezone.offset',
    'location.timezone.description', 'email', 'login.username', 'id.name', 'id.value', 'dob.date',
    'dob.age', 'registered.date', 'phone', 'picture.large', 'nat'
]"""
_PUBLISHED = f"""
SELECT response_id, fetched_at, CAST(to_json(struct_pack(
    id := leaf[1], first_name := leaf[2], last_name := leaf[3], gender := leaf[4],
    country := array_to_string(piece[5:7], ', '), address := array_to_string(piece[8:9], ' '),
    post_code := leaf[10], latitude := leaf[11], longitude := leaf[12],
    timezone := array_to_string(piece[13:14], ', '), email := leaf[15], username := leaf[16],
    id_name := leaf[17], id_value := leaf[18], dob := leaf[19], age := leaf[20],
    registered_date := leaf[21], phone := leaf[22], picture := leaf[23], nationality := leaf[24]
)) AS VARCHAR) AS raw, 'customer_details/' || piece[16] || '.json' AS file_path
FROM (
    SELECT *,
        [json_extract(doc, '$.results[0].' || path) FOR path IN {_LEAF_FIELDS}] AS leaf,
        [coalesce(json_extract_string(value, '$'), 'None') FOR value IN leaf] AS piece
    FROM (SELECT *, {document("body")} AS doc FROM api_responses WHERE status_code = 200)
    WHERE list_bool_and([json_exists(doc, '$.results[0].' || path) FOR path IN {_LEAF_FIELDS}])
)
"""
_INGESTED = f"""
SELECT * FROM ({_PUBLISHED})
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY fetched_at DESC, response_id DESC) = 1
"""

PROFILE_PUBLISH = f"""
SELECT response_id, {PROFILE_COLUMNS} FROM ({with_profile_fields(f"({_PUBLISHED})", "raw")})
"""

PROFILE_INGEST = f"""
SELECT file_path, {PROFILE_COLUMNS} FROM ({with_profile_fields(f"({_INGESTED})", "raw")})
"""

LANDING_BULK_COPY = f"""
SELECT
    CAST(file_modification_time AS DATE) AS copy_day,
    count(*) AS files,
    count(*) FILTER (NOT is_good) AS bad_files,
    min(file_path) FILTER (NOT is_good) AS first_bad_path,
    if(bad_files > 0, 'aborted', 'loaded') AS copy_status,
    if(bad_files > 0, 0, files) AS rows_staged
FROM (SELECT *, {is_json("file_text")} AS is_good FROM ({CURRENT_FILES}))
GROUP BY copy_day
"""

LANDING_REFRESH = f"""
SELECT file_path, version_id, file_modification_time,
    (SELECT count(*) FROM ({STAGE_ATTEMPTS}) a WHERE a.version_id = f.version_id)
        AS earlier_attempts,
    {LOAD_STATUS} AS load_status
FROM ({CURRENT_FILES}) f
WHERE version_id NOT IN ({LOADED_VERSIONS})
"""

STAGE_RELOAD = f"""
SELECT id, count(*) FILTER (NOT reloaded) AS rows_before, count(*) FILTER (reloaded) AS rows_after
FROM (
    SELECT id, false AS reloaded FROM ({STAGED})
    UNION ALL
    SELECT id, true FROM ({with_profile_fields(f"({CURRENT_FILES})", "file_text")})
    WHERE {is_json("file_text")}
)
GROUP BY id
"""

# Medallion layers

_VALID_PROFILES = f"(SELECT {PROFILE_COLUMNS} FROM ({EXTRACTED}) WHERE NOT bad_age)"

STAGE_PREVIEW = (
    f"SELECT version_id, batch_id, {PROFILE_COLUMNS}, bad_age FROM ({EXTRACTED})"
)

PENDING_GATE = f"""
SELECT (SELECT count(*) FROM stage_records) AS stage_rows, count(*) AS pending_rows,
    count(*) > 0 AS proceed
FROM ({_select_pending(f"({STAGED})", "bronze_profiles")})
"""

BRONZE_LOAD = _select_pending(_VALID_PROFILES, "bronze_profiles")

BRONZE_LOAD_GUARDED = f"""
SELECT {PROFILE_COLUMNS} FROM ({EXTRACTED}) ANTI JOIN bronze_profiles USING (id)
WHERE id IS NOT NULL AND NOT bad_age
QUALIFY row_number() OVER (PARTITION BY id ORDER BY {_OLDEST_FIRST}) = 1
"""

SILVER_LOAD = _select_pending(
    f"({select_cleaned('bronze_profiles')})", "silver_profiles"
)

SILVER_PREVIEW = _select_pending(
    f"({select_cleaned('bronze_profiles', no_document='NULL')})", "silver_profiles"
)

GOLD_LOAD = _assign_trackers(
    f"({_select_pending('silver_profiles', 'gold_profiles')})", _MAX_TRACKER
)

GOLD_PREVIEW = _assign_trackers(
    f"({_select_pending('silver_profiles', 'gold_profiles')})"
)

MEDALLION_RUN = f"""
SELECT * FROM ({select_new_gold_rows(f"(FROM bronze_profiles UNION ALL {BRONZE_LOAD})")})
WHERE (SELECT proceed FROM ({PENDING_GATE}))
"""

_RUN_STEPS = f"""
gate AS ({PENDING_GATE}),
to_bronze AS ({_select_pending(f"({EXTRACTED})", "bronze_profiles")}),
bronze AS (FROM bronze_profiles UNION ALL {BRONZE_LOAD}),
to_silver AS (FROM bronze WHERE id[1:5] NOT IN (SELECT id FROM silver_profiles)),
to_gold AS ({select_new_gold_rows("bronze")}),
loads(step_no, step, offered, loaded) AS (
    SELECT 2, 'bronze', count(*), count(*) FILTER (NOT bad_age) FROM to_bronze
    UNION ALL SELECT 3, 'silver', count(*), count(*) FILTER ({IS_CLEANABLE}) FROM to_silver
    UNION ALL SELECT 4, 'gold', count(*), count(*) FROM to_gold
    UNION ALL
    SELECT 5, 'export', count(*), count(*) FROM (FROM gold_profiles UNION ALL FROM to_gold)
)"""

# Step report for an uninterrupted daily run, excluding timestamps.
DAILY_RUN_STEPS = f"""
WITH {_RUN_STEPS}
SELECT step_no, step, 'succeeded' AS status, loaded AS rows, offered - loaded AS rejected,
    CAST(NULL AS VARCHAR) AS error
FROM loads WHERE (SELECT proceed FROM gate)
UNION ALL
SELECT 1, 'gate', if(proceed, 'open', 'closed'), 0, 0, NULL FROM gate
"""

FAILED_RUN_RECOVERY = f"""
WITH {_RUN_STEPS},
steps AS (FROM loads UNION ALL SELECT 1, 'gate', pending_rows, pending_rows FROM gate),
attempts AS (
    SELECT CAST(row_number() OVER (ORDER BY step_no) AS INTEGER) AS attempt_no, step_no AS first,
        if(proceed, lead(step_no, 1, 6) OVER (ORDER BY step_no), 1) AS stop
    FROM steps, gate WHERE step_no = 1 OR (proceed AND offered > loaded)
)
SELECT attempt_no, step_no, step AS step_name,
    CASE WHEN step_no < stop THEN 'succeeded' WHEN step_no > stop THEN 'skipped'
        WHEN step_no = 1 THEN 'closed' ELSE 'failed' END AS step_status,
    if(step_status = 'succeeded', loaded, 0) AS row_count,
    if(step_status = 'failed', offered - loaded, 0) AS bad_rows,
    'RejectedRows: ' || nullif(bad_rows, 0) || ' pending rows cannot be read and were quarantined.'
        AS error_text
FROM attempts JOIN steps ON step_no >= first
"""

MEDALLION_RESUME = select_new_gold_rows("bronze_profiles")

SILVER_GOLD_REBUILD = _assign_trackers(f"({select_cleaned('bronze_profiles')})")

LAYERS_BOOTSTRAP = f"""
WITH bronze AS {_VALID_PROFILES}, silver AS ({select_cleaned("bronze")}),
layers AS (
    SELECT 'bronze' AS layer, count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
        count(*) - count(id) AS null_ids, (SELECT count(*) FROM stage_records) AS offered
    FROM bronze
    UNION ALL
    SELECT 'silver', count(*), count(DISTINCT id), count(*) - count(id),
        (SELECT count(*) FROM bronze)
    FROM silver
    UNION ALL
    SELECT 'gold', count(*), count(DISTINCT id), count(*) - count(id), count(*) FROM silver
)
SELECT * EXCLUDE (offered), offered - row_count AS quarantined, null_ids > 0 AS blocked,
    if(layer = 'gold', row_count, NULL) AS last_tracker
FROM layers
"""

LAYER_STATUS = f"""
WITH ids AS (
    SELECT layer, id, count(*) AS n FROM (
        SELECT 'stage' AS layer, id FROM ({STAGED})
        {render_for_each("UNION ALL SELECT '@', id FROM @_profiles", ("bronze", "silver", "gold"), " ")}
    )
    GROUP BY ALL
)
SELECT layer,
    CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count,
    coalesce(max(n) FILTER (id IS NULL), 0) AS null_ids,
    count(id) AS distinct_ids,
    count(id) FILTER (n > 1) AS repeated_ids,
    coalesce(max(n) FILTER (id IS NOT NULL), 0) AS largest_id_rows,
    if(layer = 'gold', {_MAX_TRACKER}, NULL) AS last_tracker
FROM unnest(['stage', 'bronze', 'silver', 'gold']) AS layers(layer) LEFT JOIN ids USING (layer)
GROUP BY layer
"""

MEDALLION_BACKFILL = f"""
WITH bronze AS (
    SELECT {PROFILE_COLUMNS}, batch_id FROM ({EXTRACTED}) WHERE id IS NOT NULL AND NOT bad_age
    QUALIFY batch_id = min(batch_id) OVER (PARTITION BY id)
),
silver AS (
    SELECT * FROM ({select_cleaned("bronze")}) QUALIFY batch_id = min(batch_id) OVER (PARTITION BY id)
)
{_assign_trackers("silver", order=f"batch_id, {_TRACKER_ORDER}")}
"""

# Upserts and repairs

BRONZE_UPSERT = f"""
WITH latest AS (
    SELECT {PROFILE_COLUMNS} FROM ({EXTRACTED}) WHERE id IS NOT NULL AND NOT bad_age
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY {_NEWEST_FIRST}) = 1
)
SELECT l.*, CASE
    WHEN count(b.id) = 0 THEN 'inserted'
    WHEN count(b.id) = 1 AND bool_and({_profiles_equal("l", "b")}) THEN 'unchanged'
    ELSE 'updated'
END AS merge_action
FROM latest l LEFT JOIN bronze_profiles b ON l.id = b.id
GROUP BY ALL
UNION ALL
SELECT *, 'untouched' FROM bronze_profiles ANTI JOIN latest USING (id)
"""

GOLD_UPSERT = f"""
WITH latest AS (
    SELECT {PROFILE_COLUMNS} FROM ({select_cleaned(f"({EXTRACTED})")})
    WHERE id IS NOT NULL AND username IS NOT NULL AND NOT bad_age
    QUALIFY row_number() OVER (PARTITION BY id, username ORDER BY {_NEWEST_FIRST}) = 1
),
newcomers AS (FROM latest ANTI JOIN gold_profiles USING (id, username))
SELECT g.customer_tracker, l.*,
    if({_profiles_equal("l", "g")}, 'unchanged', 'updated') AS merge_action
FROM gold_profiles g JOIN latest l ON g.id = l.id AND g.username = l.username
UNION ALL
SELECT *, 'untouched' FROM gold_profiles ANTI JOIN latest USING (id, username)
UNION ALL
SELECT *, 'inserted' FROM ({_assign_trackers("newcomers", _MAX_TRACKER, "id, username")})
"""

GOLD_FULL_ID_MIGRATION = """
SELECT customer_tracker, g.id AS short_id,
    if(count(DISTINCT b.id) = 1, min(b.id), NULL) AS full_id,
    count(DISTINCT b.id) AS candidates,
    CASE candidates WHEN 0 THEN 'orphan' WHEN 1 THEN 'resolved' ELSE 'ambiguous' END AS resolution
FROM gold_profiles g LEFT JOIN bronze_profiles b ON b.id[1:5] = g.id AND b.username = g.username
GROUP BY customer_tracker, g.id
"""

GOLD_DUPLICATE_PURGE = f"""
SELECT customer_tracker AS removed_tracker,
    min(customer_tracker) OVER (PARTITION BY {PROFILE_COLUMNS}) AS kept_tracker, id
FROM gold_profiles
QUALIFY removed_tracker > kept_tracker
"""

STAGE_PURGE = f"""
SELECT version_id, raw, file_path, file_modification_time, batch_id
FROM ({STAGED}) ANTI JOIN bronze_profiles USING (id)
"""

# Change history

PROFILE_HISTORY = f"""
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_OLDEST_FIRST}) AS place,
        [{PROFILE_COLUMNS}] AS profile
    FROM ({STAGED}) WHERE id IS NOT NULL
),
openers AS (
    FROM placed QUALIFY profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY id ORDER BY place)
)
SELECT {PROFILE_COLUMNS}, row_number() OVER versions AS version_no,
    file_modification_time AS valid_from, lead(file_modification_time) OVER versions AS valid_to,
    valid_to IS NULL AS is_current
FROM openers
WINDOW versions AS (PARTITION BY id ORDER BY place)
"""

PROFILE_CHANGE_FEED = f"""
WITH fields AS (
    SELECT topic_partition, topic_offset, id, published_at,
        unnest([{render_for_each("'@'")}]) AS field_name, unnest([{PROFILE_COLUMNS}]) AS new_value
    FROM ({MESSAGES}) WHERE id IS NOT NULL
)
SELECT topic_partition, topic_offset, field_name, id, published_at,
    lag(new_value) OVER sent AS old_value, new_value
FROM fields
WINDOW sent AS (PARTITION BY id, field_name ORDER BY published_at, topic_partition, topic_offset)
QUALIFY row_number() OVER sent > 1 AND old_value IS DISTINCT FROM new_value
"""

# Exports

GOLD_CSV_EXPORT = f"""
SELECT * REPLACE ({_EXPORTED_TEXT_COLUMNS}), row_number() OVER (ORDER BY customer_tracker) AS export_position
FROM gold_profiles
"""

API_TO_EXPORT = f"""
WITH enlarged_stage AS (SELECT raw FROM stage_records UNION ALL SELECT raw FROM ({_INGESTED}))
SELECT * REPLACE ({_EXPORTED_TEXT_COLUMNS}) FROM (
    FROM gold_profiles
    UNION ALL
    (WITH stage_records AS (FROM enlarged_stage) {MEDALLION_RUN})
)
"""

_CSV_FIELD_PATTERN = r'("(?:[^"]|"")*"|[^",][^,]*|),'
_CSV_COLUMNS = ", ".join(
    f"cells[{index}] AS {name}" for index, name in enumerate(GOLD_SCHEMA.names, 1)
)
EXPORT_READ = rf"""
WITH split AS (
    SELECT file_name, record_no, [
        nullif(if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), nullif(cell, '')), '\N')
        FOR cell IN regexp_extract_all(csv_text || ',', '{_CSV_FIELD_PATTERN}', 1)
    ] AS cells
    FROM export_records
    WHERE record_no <> 1 AND regexp_full_match(csv_text || ',', '(?:{_CSV_FIELD_PATTERN}){{21}}')
),
typed AS (
    SELECT *,
        TRY_CAST(regexp_extract(customer_tracker, '^[+-]?[0-9]+$') AS BIGINT) AS tracker,
        TRY_CAST(regexp_extract(age, '^[+-]?[0-9]+$') AS INTEGER) AS age_number,
        {decimal_number("latitude")} AS latitude_number,
        {decimal_number("longitude")} AS longitude_number
    FROM (SELECT file_name, record_no, {_CSV_COLUMNS} FROM split)
)
SELECT * EXCLUDE (tracker, {render_for_each("@_number", NUMBER_FIELDS)})
    REPLACE (tracker AS customer_tracker, {render_for_each("@_number AS @", NUMBER_FIELDS)})
FROM typed
WHERE tracker IS NOT NULL AND {render_for_each("(@ IS NULL OR @_number IS NOT NULL)", NUMBER_FIELDS, " AND ")}
"""

EXPORT_DELTA = f"""
WITH delivered AS (
    SELECT * EXCLUDE (file_name, record_no) FROM ({EXPORT_READ})
    QUALIFY row_number() OVER (PARTITION BY customer_tracker ORDER BY file_name, record_no) = 1
),
changes AS (
    SELECT customer_tracker,
        concat_ws(',', {render_for_each("if(g.@ IS DISTINCT FROM d.@, '@', NULL)")}) AS names
    FROM (SELECT * REPLACE ({_EXPORTED_TEXT_COLUMNS}) FROM gold_profiles) g
    JOIN delivered d USING (customer_tracker)
)
SELECT g.*, 'changed' AS change_kind, names AS changed_columns
FROM gold_profiles g JOIN changes USING (customer_tracker) WHERE names <> ''
UNION ALL
SELECT *, 'added', NULL FROM gold_profiles ANTI JOIN delivered USING (customer_tracker)
UNION ALL
SELECT *, 'removed', NULL FROM delivered ANTI JOIN gold_profiles USING (customer_tracker)
"""

# Quarantine replay and data erasure

_COMMA_REPLACEMENTS = dict.fromkeys(CONVERSION_EXPRESSIONS, ",") | {
    "latitude": ".",
    "longitude": ".",
}
_REPAIRED_COLUMNS = ", ".join(
    f"if({expr} IS NULL, translate({name}, ', ', '{_COMMA_REPLACEMENTS[name]}'), {name}) AS {name}"
    for name, expr in CONVERSION_EXPRESSIONS.items()
)
_VALID_OR_NULL_COLUMNS = ", ".join(
    f"if({expr} IS NULL, NULL, {name}) AS {name}"
    for name, expr in CONVERSION_EXPRESSIONS.items()
)
QUARANTINE_REPLAY = f"""
WITH silver AS (FROM silver_profiles UNION ALL {SILVER_LOAD}),
gold AS (FROM gold_profiles UNION ALL {MEDALLION_RESUME}),
rejected AS (
    FROM bronze_profiles
    WHERE id[1:5] NOT IN (SELECT id FROM silver_profiles) AND NOT ({IS_CLEANABLE})
),
repaired AS (SELECT * REPLACE ({_VALID_OR_NULL_COLUMNS}) FROM (SELECT * REPLACE ({_REPAIRED_COLUMNS}) FROM rejected)),
enlarged AS (FROM silver UNION ALL {_select_pending(f"({select_cleaned('repaired')})", "silver")})
{_assign_trackers(f"({_select_pending('enlarged', 'gold')})", _MAX_TRACKER.replace("gold_profiles", "gold"))}
"""

_STORES = ("landing", "stage", "bronze", "silver", "gold")
_NAME_FIELDS = ("username", "first_name", "last_name")
_ERASED_ACCOUNTS = f"""
@ AS (
    SELECT (
        SELECT min(b.id) FROM bronze b
        WHERE b.id[1:5] = a.id
            AND {render_for_each("b.@ IS NOT DISTINCT FROM a.@", _NAME_FIELDS, " AND ")}
    ) AS id
    FROM @_profiles a
)"""
PROFILE_ERASURE = f"""
WITH listed AS (
    SELECT DISTINCT id FROM bronze_profiles
    WHERE id IS NOT NULL AND regexp_matches(registered_date, '^([01][0-9][0-9]|200)[0-9]')
),
landing AS ({with_profile_fields("landing_files", "file_text")}),
stage AS ({STAGED}),
bronze AS (FROM bronze_profiles SEMI JOIN listed USING (id)),
{render_for_each(_ERASED_ACCOUNTS, ("silver", "gold"))}
SELECT id, {render_for_each("(SELECT count(*) FROM @ WHERE @.id = listed.id) AS @_rows", _STORES)}
FROM listed
"""
