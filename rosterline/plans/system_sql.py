"""DuckDB reference queries for the `system` jobs with default settings."""

from rosterline.plans.shared_sql import (
    ACCOUNT_COLUMNS_SQL,
    POSITION_COLUMNS_SQL,
    TOPIC_CTES,
    is_named,
    parse_date_prefix,
    to_utc,
)

LIVE_DEPLOYMENT_RUN = f"""{TOPIC_CTES}, aliases AS MATERIALIZED (
    SELECT id, email FROM user_profiles UNION SELECT id, email FROM records WHERE id IS NOT NULL
), erased AS (
    SELECT id FROM aliases a WHERE {is_named("erasure", "a.id", "a.email")}
), addresses AS (
    SELECT sha256(email) AS address FROM subject_requests WHERE kind = 'erasure'
    UNION SELECT a.email FROM aliases a JOIN subject_requests r ON r.profile_id = a.id WHERE kind = 'erasure'
), accounts AS (
    SELECT {ACCOUNT_COLUMNS_SQL} FROM current_records UNION ALL FROM user_profiles ANTI JOIN current_records USING (id)
), collected AS (
    SELECT uuid AS id, email, nat AS nationality, country FROM profiles
    UNION ALL SELECT NULL, email, nationality, country FROM user_collection
)
SELECT 'keyed' AS store, id, email, nationality, country FROM accounts ANTI JOIN erased USING (id)
UNION ALL
SELECT 'collection', NULL, email, nationality, country
FROM collected ANTI JOIN erased USING (id) ANTI JOIN addresses ON address = sha256(email)
"""

_CORRECTED_COLUMNS = ",\n           ".join(
    f"""coalesce((SELECT last({value} ORDER BY submitted_at, correction_id) FROM profile_corrections c
                  WHERE c.profile_id = a.id AND c."{name}" IS NOT NULL
                    AND (a.msg_time > {to_utc("submitted_at")}) IS NOT TRUE), a."{name}") AS "{name}\""""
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
    for value in [f"sha256(c.{name})" if name in ("email", "phone") else f'c."{name}"']
)

LIVE_ACCOUNT_UPKEEP = f"""{TOPIC_CTES}, accounts AS MATERIALIZED (
    SELECT {ACCOUNT_COLUMNS_SQL}, msg_time FROM current_records JOIN (SELECT {POSITION_COLUMNS_SQL}, msg_time FROM items) USING ({POSITION_COLUMNS_SQL})
    UNION ALL SELECT *, NULL FROM user_profiles ANTI JOIN current_records USING (id)
), corrected AS MATERIALIZED (
    SELECT id, {_CORRECTED_COLUMNS}, inscription
    FROM accounts a WHERE {parse_date_prefix("inscription")} >= DATE '2014-02-03'
)
SELECT *, (SELECT count(DISTINCT request_id) FROM (SELECT *, sha256(email) AS hashed FROM subject_requests) r
           WHERE kind = 'access' AND (r.profile_id = a.id OR r.hashed = a.email)) AS access_requests
FROM corrected a
"""
