"""DuckDB reference queries that compute the expected audit results from the stored tables."""

from __future__ import annotations

import string

from cupel.functions.plain_sql import (
    CONVERSION_EXPRESSIONS,
    CURRENT_FILES,
    MESSAGES,
    PROFILE_COLUMNS,
    PROFILE_FILES,
    STAGE_ATTEMPTS,
    STAGED,
    select_cleaned,
    digits,
    render_for_each,
    is_json,
    with_profile_fields,
)

_LANDED_PROFILES = with_profile_fields(f"({PROFILE_FILES})", "file_text")

# Keys

BRONZE_SHORT_IDS = "SELECT id, id[1:5] AS short_id FROM bronze_profiles"

SHORT_ID_COLLISIONS = """
SELECT id[1:5] AS short_id, count(DISTINCT id) AS full_ids, count(*) AS bronze_rows,
    min(id) AS first_id, max(id) AS last_id
FROM bronze_profiles
GROUP BY short_id HAVING full_ids > 1
"""

SHORT_ID_LOSSES = """
WITH holders AS (
    SELECT id AS short_id, count(*) AS holder_rows, min(username) AS holder_username
    FROM silver_profiles GROUP BY id
),
loaded AS (
    SELECT b.id FROM bronze_profiles b
    SEMI JOIN silver_profiles s ON s.id = b.id[1:5] AND s.username IS NOT DISTINCT FROM b.username
)
SELECT id, short_id, bronze_rows, holder_rows, holder_username
FROM (SELECT id, id[1:5] AS short_id, count(*) AS bronze_rows FROM bronze_profiles GROUP BY id)
JOIN holders USING (short_id) ANTI JOIN loaded USING (id)
"""

ID_LENGTH_SWEEP = """
WITH prefixes AS (
    SELECT id_length, count(*) AS ids
    FROM (
        SELECT id, unnest(range(1, 37)) AS id_length
        FROM (SELECT DISTINCT id FROM bronze_profiles WHERE id IS NOT NULL)
    )
    GROUP BY id_length, id[1:id_length]
)
SELECT CAST(id_length AS INTEGER) AS id_length, count(ids) AS prefixes,
    CAST(coalesce(sum(ids) FILTER (ids > 1), 0) AS BIGINT) AS colliding_ids,
    coalesce(max(ids), 0) AS largest_group
FROM range(1, 37) AS lengths(id_length) LEFT JOIN prefixes USING (id_length)
GROUP BY id_length
"""

TRACKER_GAPS = """
SELECT lag(customer_tracker, 1, 0) OVER (ORDER BY customer_tracker) + 1 AS gap_start,
    customer_tracker - 1 AS gap_end, customer_tracker - gap_start AS missing_trackers
FROM gold_profiles WHERE customer_tracker > 0
QUALIFY missing_trackers > 0
"""

# Landing files and load history

LANDING_LISTING = f"""
SELECT file_path, versions, file_modification_time AS last_modified,
    strlen(file_text) AS size_bytes, md5(file_text) AS content_md5
FROM ({CURRENT_FILES})
JOIN (SELECT file_path, count(*) AS versions FROM landing_files GROUP BY ALL) USING (file_path)
"""

USERNAME_OVERWRITE_LOSSES = f"""
WITH versions AS (
    SELECT *, lead(file_modification_time) OVER path AS lost_at,
        lead(id) OVER path AS replaced_by_id
    FROM ({_LANDED_PROFILES})
    WINDOW path AS (PARTITION BY file_path ORDER BY file_modification_time, version_id)
)
SELECT id, file_path, lost_at, replaced_by_id,
    EXISTS (FROM ({STAGED}) s WHERE s.id = v.id) AS reached_stage
FROM versions v ANTI JOIN (FROM versions WHERE lost_at IS NULL) USING (id)
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY file_modification_time DESC, version_id DESC
) = 1
"""

LOAD_HISTORY_LAST_HOUR = f"""
SELECT *, row_number() OVER (ORDER BY last_load_time DESC, load_id DESC) AS recency_rank
FROM ({STAGE_ATTEMPTS})
WHERE last_load_time >= (SELECT max(last_load_time) FROM load_history) - INTERVAL 1 HOUR
"""

LOAD_HISTORY_FOR_PIPE = "SELECT * FROM load_history WHERE pipe_name = 'profiles_pipe'"

PIPE_STATUS = f"""
WITH last_load AS (
    FROM ({STAGE_ATTEMPTS}) WHERE pipe_name = 'profiles_pipe' AND load_status = 'Loaded'
    ORDER BY last_load_time DESC, load_id DESC LIMIT 1
)
SELECT 'profiles_pipe' AS pipe_name, count(*) AS pending_files,
    min(file_modification_time) AS oldest_pending_at,
    (SELECT last_load_time FROM last_load) AS last_loaded_at,
    (SELECT file_path FROM last_load) AS last_loaded_path
FROM ({PROFILE_FILES}) ANTI JOIN ({STAGE_ATTEMPTS}) USING (version_id)
"""

LOAD_HEALTH_DAILY = """
SELECT * EXCLUDE (delays), delays[(len(delays) + 1) // 2] AS p50_delay_us,
    delays[(19 * len(delays) + 19) // 20] AS p95_delay_us
FROM (
    SELECT CAST(last_load_time AS DATE) AS load_day, table_name, pipe_name, count(*) AS attempts,
        count(*) FILTER (load_status <> 'Loaded') AS failures,
        count(DISTINCT version_id) AS versions, CAST(sum(row_count) AS BIGINT) AS rows_loaded,
        list_sort(
            list(epoch_us(last_load_time) - epoch_us(file_modification_time))
            FILTER (load_status = 'Loaded')
        ) AS delays
    FROM load_history GROUP BY ALL
)
"""

# Topic messages and consumers

TOPIC_ORDER_AUDIT = """
SELECT topic_partition, count(*) AS messages,
    CAST(sum(copies - 1) AS BIGINT) AS redelivered_rows,
    min(topic_offset) AS first_offset, max(topic_offset) AS last_offset,
    last_offset - first_offset + 1 - messages AS missing_offsets,
    count(*) FILTER (lateness > 0) AS late_messages, greatest(max(lateness), 0) AS max_lateness_us
FROM (
    SELECT *, epoch_us(max(published_at) OVER (PARTITION BY topic_partition ORDER BY topic_offset))
        - epoch_us(published_at) AS lateness
    FROM (
        SELECT topic_partition, topic_offset, published_at, count(*) AS copies
        FROM topic_messages GROUP BY ALL
    )
)
GROUP BY topic_partition
"""

TOPIC_DEAD_LETTERS = f"""
SELECT topic_partition, topic_offset, published_at, CASE
    WHEN coalesce(octet_length(payload), 0) = 0 THEN 'no_payload'
    WHEN text IS NULL THEN 'bad_utf8'
    WHEN NOT {is_json("text")} THEN 'bad_json'
    WHEN doc IS NULL THEN 'not_object'
    ELSE 'no_username'
END AS reason, payload
FROM ({MESSAGES}) WHERE file_path IS NULL
"""

CONSUMER_LAG = """
WITH pairs AS (
    SELECT unnest((SELECT list(DISTINCT consumer_group) FROM offset_commits)) AS consumer_group, *
    FROM (
        SELECT topic_partition FROM topic_messages UNION SELECT topic_partition FROM offset_commits
    )
),
positions AS (
    SELECT consumer_group, topic_partition,
        last(next_offset ORDER BY committed_at, commit_id) AS next_offset
    FROM offset_commits GROUP BY ALL
)
SELECT consumer_group, topic_partition, next_offset, max(topic_offset) + 1 AS end_offset,
    count(DISTINCT topic_offset) FILTER (is_unread) AS unread_messages,
    min(published_at) FILTER (is_unread) AS oldest_unread_at
FROM (
    SELECT *, next_offset IS NULL OR topic_offset >= next_offset AS is_unread
    FROM pairs LEFT JOIN positions USING (consumer_group, topic_partition)
    LEFT JOIN topic_messages USING (topic_partition)
)
GROUP BY ALL
"""

DRAIN_RUN_REPORT = f"""
WITH dated AS (SELECT *, CAST(published_at AS DATE) AS run_day FROM ({MESSAGES})),
calendar AS (
    SELECT CAST(unnest(generate_series(min(run_day), max(run_day), INTERVAL 1 DAY)) AS DATE)
        AS run_day
    FROM dated
)
SELECT run_day, count(file_path) AS processed, count(topic_offset) - processed AS rejected,
    count(DISTINCT file_path) AS files_written,
    CASE WHEN rejected > 0 THEN 'with_rejects' WHEN processed > 0 THEN 'clean' ELSE 'empty' END
        AS run_status
FROM calendar LEFT JOIN dated USING (run_day)
GROUP BY run_day
"""

# Reconciliation

STAGE_LOAD_RECONCILE = f"""
SELECT version_id, CAST(coalesce(reported, 0) AS BIGINT) AS reported_rows,
    coalesce(staged, 0) AS staged_rows, CASE
        WHEN staged_rows < reported_rows THEN 'rows_missing'
        WHEN staged_rows > reported_rows THEN 'rows_unrecorded'
        WHEN staged_rows > 1 THEN 'loaded_again'
    END AS finding
FROM (
    SELECT version_id, sum(row_count) AS reported
    FROM ({STAGE_ATTEMPTS}) WHERE load_status = 'Loaded' GROUP BY ALL
)
FULL JOIN (SELECT version_id, count(*) AS staged FROM stage_records GROUP BY ALL) USING (version_id)
WHERE finding IS NOT NULL
"""

SILVER_DRIFT = f"""
WITH expected AS ({select_cleaned("bronze_profiles")})
SELECT *, if(EXISTS (
    FROM expected e WHERE [e.id, e.username] IS NOT DISTINCT FROM [s.id, s.username]
), 'differs', 'no_source') AS drift_kind
FROM silver_profiles s
ANTI JOIN expected e ON {render_for_each("e.@ IS NOT DISTINCT FROM s.@", separator=" AND ")}
"""

SILVER_GOLD_DIFF = f"""
WITH gold AS (SELECT {PROFILE_COLUMNS} FROM gold_profiles)
SELECT id, count(*) FILTER (side = 1) AS silver_rows, count(*) FILTER (side = 2) AS gold_rows,
    count(*) FILTER (side = 3) AS only_in_silver, count(*) FILTER (side = 4) AS only_in_gold,
    CASE WHEN gold_rows = 0 THEN 'not_in_gold' WHEN silver_rows = 0 THEN 'not_in_silver'
        ELSE 'mismatch' END AS diff_kind
FROM (
    SELECT id, 1 AS side FROM silver_profiles
    UNION ALL SELECT id, 2 FROM gold
    UNION ALL SELECT id, 3 FROM (FROM silver_profiles EXCEPT ALL FROM gold)
    UNION ALL SELECT id, 4 FROM (FROM gold EXCEPT ALL FROM silver_profiles)
)
GROUP BY id HAVING only_in_silver + only_in_gold > 0
"""

_LAYER_LINEAGE_TEMPLATE = """
UNION ALL SELECT b.id, '@' FROM bronze_profiles b
SEMI JOIN @_profiles l ON l.id = b.id[1:5] AND l.username IS NOT DISTINCT FROM b.username
"""
PROFILE_LINEAGE = f"""
SELECT id,
    {render_for_each("count(*) FILTER (store = '@') AS @_count", ("topic", "landing", "stage", "bronze"))},
    {render_for_each("bool_or(store = '@') AS in_@", ("silver", "gold"))},
    arg_max(store, list_position(['topic', 'landing', 'stage', 'bronze', 'silver', 'gold'], store))
        AS furthest
FROM (
    SELECT id, 'topic' AS store FROM ({MESSAGES})
    UNION ALL SELECT id, 'landing' FROM ({_LANDED_PROFILES})
    UNION ALL SELECT id, 'stage' FROM ({STAGED})
    UNION ALL SELECT id, 'bronze' FROM bronze_profiles
    {render_for_each(_LAYER_LINEAGE_TEMPLATE, ("silver", "gold"), "")}
)
WHERE id IS NOT NULL
GROUP BY id
"""

# Drift

STAGE_SCHEMA_DRIFT = f"""
WITH objects AS (SELECT doc, batch_id FROM ({STAGED}) WHERE doc IS NOT NULL),
members AS (
    SELECT batch_id, unnest(json_keys(doc)) AS member_name, unnest(json_type(doc, '$.*')) AS kind
    FROM objects
    UNION ALL
    SELECT batch_id, unnest([n FOR n IN [{render_for_each("'@'")}] IF n NOT IN json_keys(doc)]), 'missing'
    FROM objects
)
SELECT member_name, CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind)
    END AS json_type,
    count(*) AS documents, min(batch_id) AS first_batch, max(batch_id) AS last_batch,
    member_name IN ({render_for_each("'@'")}) AS expected
FROM members GROUP BY ALL
"""

BATCH_MIX_DRIFT = f"""
WITH counts AS (
    SELECT batch_id, field_name, value, count(*) AS n
    FROM (
        SELECT batch_id, unnest(['nationality', 'gender', 'id_name']) AS field_name,
            unnest([nationality, gender, id_name]) AS value
        FROM ({STAGED})
    )
    GROUP BY ALL
),
sides AS (
    SELECT b.batch_id, field_name, sum(if(c.batch_id = b.batch_id, n, 0)) AS present,
        sum(if(c.batch_id < b.batch_id, n, 0)) AS earlier
    FROM (SELECT DISTINCT batch_id FROM counts) b JOIN counts c ON c.batch_id <= b.batch_id
    GROUP BY b.batch_id, field_name, value
)
SELECT batch_id, field_name, batch_rows, earlier_rows,
    sum(abs(present / batch_rows - earlier / nullif(earlier_rows, 0))) / 2 AS distance,
    count(*) FILTER (earlier = 0) AS new_values
FROM (
    SELECT *, CAST(sum(present) OVER batch AS BIGINT) AS batch_rows,
        CAST(sum(earlier) OVER batch AS BIGINT) AS earlier_rows
    FROM sides WINDOW batch AS (PARTITION BY batch_id, field_name)
)
GROUP BY ALL
"""

# Data quality

DISTINCT_ID_VALUES = "SELECT DISTINCT id_value FROM silver_profiles"

BRONZE_COLUMN_PROFILE = f"""
WITH counts AS (
    SELECT column_name, value, count(*) AS n
    FROM (
        SELECT unnest([{render_for_each("'@'")}]) AS column_name,
            unnest([{render_for_each("CAST(@ AS VARCHAR)")}]) AS value
        FROM bronze_profiles
    )
    GROUP BY ALL
)
SELECT column_name, coalesce(max(n) FILTER (value IS NULL), 0) AS null_count,
    coalesce(max(n) FILTER (value = ''), 0) AS empty_count, count(value) AS distinct_count,
    min(length(value)) AS min_length, max(length(value)) AS max_length,
    first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM unnest([{render_for_each("'@'")}]) AS names(column_name) LEFT JOIN counts USING (column_name)
GROUP BY column_name
"""

SILVER_CAST_REJECTS = " UNION ALL ".join(f"""
    SELECT id, '{name}' AS column_name, {name} AS bad_value, count(*) AS bronze_rows
    FROM bronze_profiles WHERE {name} IS NOT NULL AND {cast_expr} IS NULL GROUP BY ALL
    """ for name, cast_expr in CONVERSION_EXPRESSIONS.items())

CLEANING_IMPACT = rf"""
SELECT nationality, count(*) AS profiles,
    count(*) FILTER (gender IN ('male', 'female')) AS gender_recased,
    count(*) FILTER (contains(email, 'example.com')) AS email_rewritten,
    count(*) FILTER (id_name = '') AS id_name_filled,
    count(*) FILTER (length({digits("phone")}) = 10) AS phone_prefixed,
    count(*) FILTER (phone <> '' AND {digits("phone")} = '') AS phone_emptied,
    count(*) FILTER (
        regexp_matches(dob, '[+-]\d\d:\d\d$') OR regexp_matches(registered_date, '[+-]\d\d:\d\d$')
    ) AS offset_dropped
FROM bronze_profiles GROUP BY nationality
"""

VALUE_SHAPES = f"""
SELECT nationality, column_name,
    translate(value, '{string.digits}{string.ascii_letters}', '{"9" * 10}{"A" * 52}') AS shape,
    count(*) AS bronze_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY nationality, column_name) AS share
FROM (
    SELECT nationality, unnest(['phone', 'post_code', 'id_value']) AS column_name,
        unnest([phone, post_code, id_value]) AS value
    FROM bronze_profiles
)
WHERE value IS NOT NULL
GROUP BY nationality, column_name, shape
"""

_RULES = {
    "id_format": "regexp_full_match(id, '[0-9a-f]{5}')",
    "gender_value": "gender IN ('Male', 'Female')",
    "name_missing": "trim(first_name, ' ') <> '' AND trim(last_name, ' ') <> ''",
    "email_format": "email LIKE '_%@_%' AND email NOT LIKE '%@%@%' AND email NOT LIKE '% %'",
    "phone_length": f"length({digits('phone')}) BETWEEN 7 AND 15",
    "position_range": "abs(latitude) <= 90 AND abs(longitude) <= 180",
    "age_range": "age BETWEEN 0 AND 120",
    "registered_before_birth": "coalesce(registered_date >= dob, true)",
}
GOLD_RULE_CHECKS = " UNION ALL ".join(
    f"SELECT customer_tracker, '{name}' AS rule_name FROM gold_profiles WHERE ({rule}) IS NOT TRUE"
    for name, rule in _RULES.items()
)
