"""DuckDB reference queries for the `quality` jobs."""

from rosterline.plans.shared_sql import (
    TOPIC_CTES,
    age_on,
    parse_date_prefix,
    mean,
    to_utc,
)
from rosterline.schemas import PROFILE_LEAVES

INGEST_QUALITY_REPORT = f"""{TOPIC_CTES}, by_document AS (
    SELECT {to_utc("m.msg_time")}::DATE AS msg_date, count(DISTINCT (msg_partition, msg_offset)) AS messages,
           count(*) FILTER (document IS NULL) AS empty_messages, count(document) AS documents,
           count(document) FILTER (results IS NULL) AS malformed_documents,
           count(*) FILTER (len(results) = 0) AS empty_documents
    FROM profile_messages m LEFT JOIN envelopes USING (msg_partition, msg_offset) GROUP BY 1
)
SELECT d.*, count(item_no) AS profiles, count(item_no) FILTER (uuid IS NULL) AS null_id_profiles,
       count(item_no) FILTER ({parse_date_prefix("dob_date")} IS NULL) AS bad_birthday_profiles
FROM by_document d LEFT JOIN profiles p ON p.msg_time::DATE = d.msg_date GROUP BY ALL
"""

OFFSET_GAP_REPORT = f"""
SELECT msg_partition, lag(msg_offset) OVER log + 1 AS first_missing, msg_offset - 1 AS last_missing,
       last_missing - first_missing + 1 AS missing_count,
       {to_utc("lag(msg_time) OVER log")} AS time_before, {to_utc("msg_time")} AS time_after
FROM profile_messages WINDOW log AS (PARTITION BY msg_partition ORDER BY msg_offset)
QUALIFY missing_count > 0
"""

SCHEMA_DRIFT_REPORT = f"""{TOPIC_CTES.replace("WITH", "WITH RECURSIVE", 1)}, visits AS (
    SELECT NULL::VARCHAR AS field_path, profile AS value, msg_time FROM items
    UNION ALL
    SELECT concat_ws('.', field_path, unnest(json_keys(value))), unnest(json_extract(value, '$.*')), msg_time
    FROM visits WHERE json_type(value) = 'OBJECT'
)
SELECT field_path,
       CASE WHEN json_type(value) = 'VARCHAR' THEN 'string'
            WHEN json_type(value) IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(json_type(value))
            ELSE 'number' END AS json_type,
       count(*) AS occurrences, min(msg_time) AS first_seen, max(msg_time) AS last_seen,
       EXISTS (SELECT 1 FROM unnest({list(PROFILE_LEAVES.values())}) AS declared(leaf)
               WHERE starts_with(leaf || '.', field_path || '.')) AS is_declared
FROM visits WHERE field_path IS NOT NULL GROUP BY 1, 2
"""

FIELD_COMPLETENESS = "UNION ALL".join(f"""
SELECT '{path}' AS field_path, count(*) - count(value) AS null_count,
       count(*) FILTER (trim(value, ' ') = '') AS blank_count, count(DISTINCT value) AS distinct_count,
       max(length(value))::INT AS max_length
FROM (SELECT archive.{path}::VARCHAR AS value FROM profile_archive archive)
""" for path in PROFILE_LEAVES.values())

AGE_CONSISTENCY_REPORT = f"""{TOPIC_CTES}
SELECT nat AS nationality, count(*) AS profiles, count(*) - count(gap) AS not_comparable,
       count(*) FILTER (gap = 0) AS same_age, count(*) FILTER (gap < 0) AS reported_lower,
       count(*) FILTER (gap > 0) AS reported_higher, {mean("abs(gap)")} AS mean_abs_difference
FROM (SELECT nat, dob_age::BIGINT - {age_on("dob_date", "msg_time::DATE")} AS gap FROM profiles)
GROUP BY nat
"""

STORE_RECONCILIATION = """
WITH keyed AS (
    SELECT email AS email_hash, count(*) AS n, list_sort(list(DISTINCT to_json([nationality, country]))) AS origins
    FROM user_profiles WHERE email IS NOT NULL GROUP BY 1
), collected AS (
    SELECT sha256(email) AS email_hash, count(*) AS n,
           list_sort(list(DISTINCT to_json([nationality, country]))) AS origins
    FROM user_collection WHERE email IS NOT NULL GROUP BY 1
)
SELECT email_hash, coalesce(k.n, 0) AS keyed_rows, coalesce(c.n, 0) AS collection_rows,
       CASE WHEN c.n IS NULL THEN 'keyed_only' WHEN k.n IS NULL THEN 'collection_only'
            WHEN k.origins = c.origins THEN 'agree' ELSE 'differ' END AS status
FROM keyed k FULL JOIN collected c USING (email_hash)
"""
