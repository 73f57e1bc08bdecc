"""DuckDB reference queries for the `subjects` jobs with default settings."""

from rosterline.plans.shared_sql import (
    TOPIC_CTES,
    age_on,
    is_named,
    parse_date_prefix,
    strict_json,
    to_utc,
)

_LATEST_VALUES = ",\n           ".join(
    f'last("{name}" ORDER BY submitted_at, correction_id) FILTER ("{name}" IS NOT NULL) AS "{name}"'
    for name in (
        "first",
        "last",
        "email",
        "phone",
        "birthday",
        "city",
        "state",
        "country",
    )
)
_CORRECTIONS_CTE = f"""
WITH fixes AS (
    SELECT profile_id, {_LATEST_VALUES}
    FROM profile_corrections GROUP BY profile_id
)"""

SUBJECT_ACCESS = """
SELECT DISTINCT r.request_id, a.*
FROM subject_requests r JOIN user_profiles a ON r.profile_id = a.id OR sha256(r.email) = a.email
WHERE r.kind = 'access'
"""

SUBJECT_RECTIFICATION = f"""{_CORRECTIONS_CTE}
SELECT a.id, a.gender, a.nationality, a.title,
       coalesce(f.first, a.first) AS "first", coalesce(f.last, a.last) AS "last",
       if(f.first IS NULL AND f.last IS NULL, a.full_name,
          concat_ws(' ', coalesce(f.first, a.first), coalesce(f.last, a.last))) AS full_name,
       a.username, coalesce(sha256(f.email), a.email) AS email, coalesce(sha256(f.phone), a.phone) AS phone,
       if(f.city IS NULL AND f.state IS NULL AND f.country IS NULL, a.full_address,
          concat_ws(', ', coalesce(f.city, a.city), coalesce(f.state, a.state), coalesce(f.country, a.country))
       ) AS full_address,
       if(f.birthday IS NULL, a.age, {age_on("f.birthday")}) AS age,
       a.inscription, coalesce(f.birthday, a.birthday) AS birthday, coalesce(f.city, a.city) AS city,
       coalesce(f.country, a.country) AS country, coalesce(f.state, a.state) AS state
FROM user_profiles a LEFT JOIN fixes f ON f.profile_id = a.id
"""

SUBJECT_OBJECTION = f"""SELECT * FROM user_profiles a WHERE NOT {is_named("objection", "a.id", "a.email")}"""

SUBJECT_ERASURE = f"""SELECT * FROM user_profiles a WHERE NOT {is_named("erasure", "a.id", "a.email")}"""

COLLECTION_ERASURE = """
SELECT * FROM user_collection d
WHERE NOT EXISTS (SELECT 1 FROM subject_requests r WHERE r.kind = 'erasure' AND r.email = d.email)
  AND NOT EXISTS (SELECT 1 FROM subject_requests r JOIN user_profiles a ON a.id = r.profile_id
                  WHERE r.kind = 'erasure' AND a.email = sha256(d.email))
"""

COLLECTION_RECTIFICATION = f"""{_CORRECTIONS_CTE}, owned AS (
    SELECT a.email AS email_hash, count(*) AS owners, max(f.email) AS new_email, max(f.country) AS new_country
    FROM user_profiles a LEFT JOIN fixes f ON f.profile_id = a.id
    GROUP BY a.email HAVING coalesce(new_email, new_country) IS NOT NULL
)
SELECT doc_id, if(owners = 1, coalesce(new_email, d.email), d.email) AS email, nationality,
       if(owners = 1, coalesce(new_country, d.country), d.country) AS country, age,
       CASE WHEN owners IS NULL THEN 'untouched' WHEN owners = 1 THEN 'corrected' ELSE 'ambiguous' END AS status
FROM user_collection d LEFT JOIN owned ON email_hash = sha256(d.email)
"""

ARCHIVE_ERASURE = f"""
WITH archived AS (SELECT archive_id, login.uuid AS id, email FROM profile_archive),
aliases AS (SELECT id, email FROM user_profiles UNION SELECT id, sha256(email) FROM archived)
SELECT * FROM archived p ANTI JOIN (SELECT id FROM aliases a WHERE {is_named("erasure", "a.id", "a.email")}) USING (id)
WHERE NOT {is_named("erasure", "p.id", "sha256(p.email)")}
"""

ERASURE_ACROSS_STORES = f"""{TOPIC_CTES}, held AS MATERIALIZED (
    SELECT 'user_profiles' AS store, id AS row_key, id, email FROM (SELECT DISTINCT * FROM user_profiles)
    UNION ALL SELECT 'user_collection', doc_id, NULL, sha256(email) FROM (SELECT DISTINCT * FROM user_collection)
    UNION ALL SELECT 'profile_archive', archive_id::TEXT, login.uuid, sha256(email) FROM profile_archive
    UNION ALL SELECT 'collection_dump', line_id::TEXT, NULL, sha256(({strict_json("doc")}) ->> '$.email')
    FROM collection_dump
    UNION ALL SELECT 'profile_messages', msg_partition || ':' || msg_offset, uuid, sha256(email) FROM profiles
    UNION ALL SELECT 'api_responses', response_id::TEXT, profile ->> '$.login.uuid', sha256(profile ->> '$.email')
    FROM (SELECT response_id, unnest(json_extract({strict_json("body")}, '$.results[*]')) AS profile
          FROM (SELECT DISTINCT * FROM api_responses))
), asked AS (
    SELECT request_id, profile_id AS id, sha256(email) AS email FROM subject_requests WHERE kind = 'erasure'
), aliases AS (
    SELECT DISTINCT id, email FROM held WHERE id IS NOT NULL
), judged AS (
    SELECT store, row_key, least(
        (SELECT min(request_id) FROM asked r WHERE r.id = h.id),
        (SELECT min(request_id) FROM asked r WHERE r.email = h.email),
        (SELECT min(request_id) FROM asked r JOIN aliases a ON a.email = r.email WHERE a.id = h.id),
        (SELECT min(request_id) FROM asked r JOIN aliases a ON a.id = r.id
         WHERE a.email = h.email AND h.store IN ('user_collection', 'collection_dump'))
    ) AS first_request
    FROM held h
)
SELECT store, row_key, count(*) AS erased_records, min(first_request) AS request_id
FROM judged WHERE first_request IS NOT NULL GROUP BY ALL
"""

STREAM_ERASURE_SUPPRESSION = f"""{TOPIC_CTES}
SELECT id, email, nationality, country
FROM current_records ANTI JOIN (SELECT id FROM records p WHERE {is_named("erasure", "p.id", "p.email")}) USING (id)
"""

PRIVACY_MAINTENANCE_RUN = f"""{_CORRECTIONS_CTE}, judged AS (
    SELECT a.id, coalesce(f.last, a.last) AS surname, coalesce(f.city, a.city) AS town,
           coalesce(f.country, a.country) AS land,
           CASE WHEN {is_named("erasure", "a.id", "a.email")} THEN 'erased'
                WHEN ({parse_date_prefix("a.inscription")} >= DATE '2014-02-03') IS NOT TRUE THEN 'expired'
                WHEN f.profile_id IS NOT NULL THEN 'corrected' ELSE 'kept' END AS outcome
    FROM user_profiles a LEFT JOIN fixes f ON f.profile_id = a.id
)
SELECT id, outcome, if(stays, surname, NULL) AS "last", if(stays, town, NULL) AS city,
       if(stays, land, NULL) AS country
FROM (SELECT *, outcome IN ('corrected', 'kept') AS stays FROM judged)
"""

SUBJECT_DATA_INVENTORY = f"""{TOPIC_CTES}, asked AS (
    SELECT DISTINCT r.request_id, r.profile_id, r.email, a.email AS stored_email
    FROM subject_requests r LEFT JOIN user_profiles a ON a.id = r.profile_id
), hashed_documents AS MATERIALIZED (
    SELECT email, sha256(email) AS email_hash FROM user_collection
)
SELECT request_id,
       (SELECT count(*) FROM user_profiles a WHERE a.id = r.profile_id OR a.email = r.email_hash) AS keyed_rows,
       (SELECT count(*) FROM hashed_documents d
        WHERE d.email = r.email OR d.email_hash = r.stored_email) AS collection_docs,
       (SELECT count(*) FROM profile_archive p
        WHERE p.login.uuid = r.profile_id OR p.email = r.email) AS archive_rows,
       (SELECT count(*) FROM profiles p WHERE p.uuid = r.profile_id OR p.email = r.email) AS topic_profiles
FROM (SELECT *, sha256(email) AS email_hash FROM asked) r
"""

REQUEST_DEADLINE_REPORT = f"""
WITH timed AS (
    SELECT date_trunc('month', {to_utc("received_at")})::DATE AS received_month, kind,
           coalesce(closed_at >= received_at, false) AS is_closed,
           if(is_closed, epoch_us(closed_at), epoch_us(TIMESTAMP '2024-02-01')) - epoch_us(received_at) AS micros
    FROM (SELECT DISTINCT * FROM subject_requests)
)
SELECT received_month, kind, count(*) AS requests, count(*) FILTER (NOT is_closed) AS still_open,
       count(*) FILTER (micros > 30 * 86400000000) AS overdue,
       median(micros) FILTER (is_closed) / 86400000000 AS median_days
FROM timed GROUP BY received_month, kind
"""
