"""DuckDB SQL equivalents of the `upkeep` jobs with their default settings."""

from rosterline.plans.shared_sql import (
    ACCOUNT_COLUMNS_SQL,
    POSITION_COLUMNS_SQL,
    TOPIC_CTES,
    select_account_records,
    age_on,
    extract_json_integer,
    strict_json,
)
from rosterline.schemas import PROFILE_LEAVES

_BACKUP_CTE = f"""
WITH backup AS (
    SELECT line_id,
           CASE WHEN json_type(checked, '/_id/$oid') = 'VARCHAR' THEN checked ->> '/_id/$oid' END AS doc_id,
           checked ->> 'email' AS email, checked ->> 'nationality' AS nationality,
           checked ->> 'country' AS country, {extract_json_integer("checked", "age")} AS age
    FROM (SELECT line_id, {strict_json("doc")} AS checked FROM collection_dump)
    WHERE json_type(checked) = 'OBJECT'
)"""

_ARCHIVE_LEAVES = ", ".join(
    f'archive.{path} AS "{name}"' for name, path in PROFILE_LEAVES.items()
)

_COMPARED_COLUMNS = "birthday city country email first gender inscription last nationality phone state title username"
_COLUMN_DIFFS = ", ".join(
    f"""CASE WHEN fresh."{name}" IS DISTINCT FROM held."{name}" THEN '{name}' END"""
    for name in _COMPARED_COLUMNS.split()
)

COLLECTION_SCAN = "SELECT doc_id, email, nationality, country, age FROM user_collection"

COLLECTION_PROJECTED_SCAN = (
    f"{_BACKUP_CTE} SELECT email, nationality, country, age FROM backup"
)

COLLECTION_RESTORE = f"""{_BACKUP_CTE}
SELECT *, false AS is_restored FROM user_collection
UNION ALL
SELECT * EXCLUDE (line_id), true FROM backup ANTI JOIN user_collection USING (doc_id) WHERE doc_id IS NOT NULL
QUALIFY line_id = max(line_id) OVER (PARTITION BY doc_id)
"""

COLLECTION_COMPACTION = """
SELECT *, if(email IS NULL, 1, count(*) OVER person) AS copies
FROM user_collection WINDOW person AS (PARTITION BY email)
QUALIFY email IS NULL OR doc_id = max(doc_id) OVER person
"""

ARCHIVE_BACKFILL_MERGE = f"""
WITH flat AS (SELECT archive_id, {_ARCHIVE_LEAVES} FROM profile_archive archive),
archived AS ({select_account_records("flat", "archive_id")})
SELECT {ACCOUNT_COLUMNS_SQL} FROM user_profiles
UNION ALL
SELECT {ACCOUNT_COLUMNS_SQL} FROM archived ANTI JOIN user_profiles USING (id) WHERE id IS NOT NULL
QUALIFY archive_id = max(archive_id) OVER (PARTITION BY id)
"""

REFRESH_STORED_AGES = f"""
SELECT *, old_age IS DISTINCT FROM age AS is_changed
FROM (SELECT id, age AS old_age, {age_on("birthday")} AS age FROM user_profiles)
"""

RECOVER_SKIPPED_PROFILES = f"""{TOPIC_CTES}, marked AS (
    SELECT p.*, line_no = first_line AS was_seen
    FROM profiles p
    JOIN (SELECT msg_partition, msg_offset, min(line_no) AS first_line FROM envelopes GROUP BY ALL)
        USING (msg_partition, msg_offset)
), known_ids AS (
    SELECT id FROM user_profiles UNION SELECT uuid FROM marked WHERE was_seen AND uuid IS NOT NULL
)
SELECT {POSITION_COLUMNS_SQL}, uuid AS id, email, nat AS nationality, country, dob_age AS age,
       uuid IS NOT NULL AND uuid NOT IN (SELECT id FROM known_ids) AS account_missing
FROM marked WHERE NOT was_seen
"""

UPSERT_CHANGE_FEED = f"""{TOPIC_CTES}
SELECT id, CASE WHEN is_new THEN 'insert' WHEN differing != '' THEN 'update' ELSE 'unchanged' END AS change_type,
       if(is_new, '', differing) AS changed_columns
FROM (SELECT fresh.id, held.id IS NULL AS is_new, concat_ws(',', {_COLUMN_DIFFS}) AS differing
      FROM current_records fresh LEFT JOIN user_profiles held ON held.id = fresh.id)
"""

PROFILE_VERSION_HISTORY = f"""{TOPIC_CTES}, tracked AS (
    SELECT uuid AS id, nat AS nationality, city, state, country, sha256(email) AS email, msg_time,
           to_json([nat, city, state, country, email])::VARCHAR AS content,
           row_number() OVER (PARTITION BY uuid ORDER BY msg_time, {POSITION_COLUMNS_SQL}) AS place
    FROM profiles WHERE uuid IS NOT NULL
), changes AS (
    SELECT *, content IS DISTINCT FROM lag(content) OVER (PARTITION BY id ORDER BY place) AS is_change
    FROM tracked
), numbered AS (
    SELECT *, count(*) FILTER (is_change) OVER (PARTITION BY id ORDER BY place) AS version_no FROM changes
)
SELECT id, version_no, nationality, city, state, country, email, min(msg_time) AS valid_from,
       lead(min(msg_time)) OVER (PARTITION BY id ORDER BY version_no) AS valid_to, count(*) AS deliveries
FROM numbered GROUP BY id, version_no, nationality, city, state, country, email
"""
