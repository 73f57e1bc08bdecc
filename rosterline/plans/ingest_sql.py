"""DuckDB reference queries for the `ingest` jobs with their default settings."""

from rosterline.plans.shared_sql import (
    ACCOUNT_COLUMNS_SQL,
    PROFILE_LEAVES_SQL,
    POSITION_COLUMNS_SQL,
    TOPIC_CTES,
    select_chart_points,
    strict_json,
    to_utc,
)

MESSAGE_STREAM_SOURCE = f"""{TOPIC_CTES}
SELECT msg_partition, msg_offset, topic, {to_utc("msg_time")} AS msg_time, producer, payload,
       octet_length(msg_value)::INT AS payload_bytes
FROM payloads
"""

STREAM_FANOUT = f"""{TOPIC_CTES}
SELECT 'preview' AS sink, id, nationality, country, email, age FROM records
UNION ALL SELECT 'keyed', id, nationality, country, email, age FROM current_records
UNION ALL SELECT 'collection', NULL, nationality, country, email, age FROM new_documents
"""

KEYED_UPSERT_SINK = f"""{TOPIC_CTES}
SELECT {ACCOUNT_COLUMNS_SQL} FROM current_records
UNION ALL SELECT {ACCOUNT_COLUMNS_SQL} FROM user_profiles WHERE id NOT IN (SELECT id FROM current_records)
"""

APPEND_SINK = f"""{TOPIC_CTES}
SELECT email, nationality, country, age, false AS is_new FROM user_collection
UNION ALL SELECT *, true FROM new_documents
"""

CONSOLE_SINK = f"{TOPIC_CTES} SELECT * FROM records"

STREAM_CHECKPOINT_RESUME = f"""{TOPIC_CTES}
SELECT {POSITION_COLUMNS_SQL}, p.uuid AS id, p.email, if(p.msg_time < TIMESTAMP '2024-01-16', 1, 2) AS run_no,
       c.uuid IS NOT NULL AS is_current
FROM profiles p LEFT JOIN current_profiles c USING ({POSITION_COLUMNS_SQL})
"""

INGEST_QUARANTINE = f"""{TOPIC_CTES}
SELECT {POSITION_COLUMNS_SQL}, if(uuid IS NULL, 'missing_id', 'invalid_id') AS reason
FROM profiles
WHERE uuid IS NULL OR NOT regexp_full_match(uuid, '[[:xdigit:]]{{8}}(-[[:xdigit:]]{{4}}){{3}}-[[:xdigit:]]{{12}}')
UNION ALL
SELECT msg_partition, msg_offset, line_no, NULL, if(results IS NULL, 'malformed_document', 'no_profiles')
FROM envelopes WHERE coalesce(len(results), 0) = 0
UNION ALL
SELECT msg_partition, msg_offset, NULL, NULL, 'empty_message'
FROM profile_messages ANTI JOIN envelopes USING (msg_partition, msg_offset)
"""

RESPONSES_TO_DASHBOARD = f"""
WITH items AS (
    SELECT unnest(json_extract({strict_json("body")}, '$.results[*]')) AS profile
    FROM (SELECT DISTINCT * FROM api_responses)
), collected AS (
    SELECT email, nat AS nationality, country, dob_age AS age FROM (SELECT {PROFILE_LEAVES_SQL} FROM items)
) {select_chart_points("collected")}
"""
