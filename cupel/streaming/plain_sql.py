"""DuckDB reference queries for each stream's final output, computed over the stored tables."""

from __future__ import annotations

from cupel.functions.plain_sql import (
    EXTRACTED,
    IS_CLEANABLE,
    LOAD_STATUS,
    LOADED_VERSIONS,
    MESSAGES,
    LATEST_MESSAGE_ORDER,
    PROFILE_COLUMNS,
    PROFILE_FILES,
    STAGE_ATTEMPTS,
    with_profile_fields,
)
from cupel.plans.plain_sql import select_new_gold_rows

TOPIC_DRAIN = f"""
WITH positions AS (
    SELECT topic_partition, last(next_offset ORDER BY committed_at, commit_id) AS next_offset
    FROM offset_commits WHERE consumer_group = 'profiles_group'
    GROUP BY topic_partition
)
SELECT file_path, count(*) OVER (PARTITION BY file_path) AS messages, topic_partition,
    topic_offset, id, text AS file_text
FROM ({MESSAGES}) LEFT JOIN positions USING (topic_partition)
WHERE file_path IS NOT NULL AND (next_offset IS NULL OR topic_offset >= next_offset)
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY {LATEST_MESSAGE_ORDER}) = 1
"""

LANDING_AUTO_INGEST = f"""
SELECT version_id, file_path, {LOAD_STATUS} AS load_status, id, username
FROM ({with_profile_fields(f"({PROFILE_FILES})", "file_text")})
WHERE version_id NOT IN ({LOADED_VERSIONS})
"""

# The ids are independent of batching; trackers and row counts assume the stage loads in one batch.
STREAM_MEDALLION = f"""
WITH bronze AS (
    FROM bronze_profiles
    UNION ALL
    SELECT {PROFILE_COLUMNS} FROM ({EXTRACTED})
    WHERE id IS NOT NULL AND NOT bad_age AND {IS_CLEANABLE}
        AND id NOT IN (SELECT id FROM bronze_profiles)
)
SELECT id, min(customer_tracker) AS first_tracker, count(*) AS gold_rows
FROM ({select_new_gold_rows("bronze")})
GROUP BY id
"""

STREAM_DISTINCT_PROFILES = f"""
SELECT id, count(*) AS messages, min(published_at) AS first_seen, max(published_at) AS last_seen,
    first(username ORDER BY {LATEST_MESSAGE_ORDER}) AS last_username
FROM ({MESSAGES}) WHERE id IS NOT NULL
GROUP BY id
"""

STREAM_CURRENT_BY_NATIONALITY = f"""
SELECT nationality, count(*) AS profiles
FROM (
    SELECT nationality FROM ({MESSAGES}) WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY {LATEST_MESSAGE_ORDER}) = 1
)
GROUP BY nationality
"""

STREAM_UNSEEN_PROFILES = f"""
SELECT topic_partition, topic_offset, id, published_at,
    EXISTS (FROM silver_profiles s WHERE s.id = m.id[1:5]) AS short_id_taken
FROM ({MESSAGES}) m ANTI JOIN bronze_profiles USING (id)
WHERE id IS NOT NULL
"""

STREAM_HOURLY_INTAKE = f"""
SELECT date_trunc('hour', published_at) AS hour_start, count(*) AS messages,
    count(*) - count(file_path) AS unusable,
    CAST(sum(coalesce(octet_length(payload), 0)) AS BIGINT) AS payload_bytes
FROM ({MESSAGES})
GROUP BY hour_start
"""

STREAM_PRODUCER_BURSTS = """
WITH marked AS (
    SELECT *, published_at > INTERVAL 60 SECONDS + lag(published_at) OVER (
        PARTITION BY topic_partition ORDER BY published_at
    ) AS opens
    FROM (SELECT DISTINCT topic_partition, topic_offset, published_at FROM topic_messages)
)
SELECT topic_partition, min(published_at) AS first_at, max(published_at) AS last_at,
    count(*) AS messages
FROM (
    SELECT *,
        count(*) FILTER (opens) OVER (PARTITION BY topic_partition ORDER BY published_at) AS burst
    FROM marked
)
GROUP BY topic_partition, burst
"""

STREAM_LANDING_DELAY = f"""
SELECT topic_partition, topic_offset, m.file_path, min(file_modification_time) AS landed_at,
    epoch_us(landed_at) - epoch_us(published_at) AS delay_us
FROM ({MESSAGES}) m LEFT JOIN landing_files f
    ON f.file_path = m.file_path AND f.file_text = m.text
    AND file_modification_time BETWEEN published_at AND published_at + INTERVAL 1 HOUR
WHERE m.file_path IS NOT NULL
GROUP BY topic_partition, topic_offset, m.file_path, published_at
"""

STREAM_LOAD_ALERTS = f"""
SELECT window_start, count(*) AS attempts, count(*) FILTER (load_status <> 'Loaded') AS failures,
    failures * 20 > attempts AS alert
FROM (
    SELECT load_status, time_bucket(INTERVAL 15 MINUTES, last_load_time)
        - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM ({STAGE_ATTEMPTS})
)
GROUP BY window_start
"""
