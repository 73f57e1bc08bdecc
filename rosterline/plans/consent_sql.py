"""DuckDB reference queries for the `consent` jobs with their default settings."""

from rosterline.plans.shared_sql import POSITION_COLUMNS_SQL, TOPIC_CTES, mean, to_utc

_GRANTS = """(
    SELECT profile_id, consent_id FROM consent_events WHERE purpose = 'analytics'
    QUALIFY row_number() OVER (PARTITION BY profile_id ORDER BY decided_at DESC, consent_id DESC) = 1
        AND is_granted
)"""

CONSENT_FILTER = f"SELECT * FROM user_profiles SEMI JOIN {_GRANTS} ON profile_id = id"

CONSENTED_NATIONALITY_SUMMARY = f"""
WITH owners AS (
    SELECT email, consent_id IS NOT NULL AS consents FROM user_profiles LEFT JOIN {_GRANTS} ON profile_id = id
)
SELECT nationality, count(*) AS user_count, {mean("age")} AS avg_age
FROM user_collection d
WHERE (SELECT bool_and(consents) FROM owners o WHERE o.email = sha256(d.email))
GROUP BY nationality
"""

CONSENT_AT_INGEST_AUDIT = f"""{TOPIC_CTES}
SELECT {POSITION_COLUMNS_SQL}, uuid AS id, consent_id,
       CASE WHEN consent_id IS NULL THEN 'none' WHEN is_granted THEN 'granted' ELSE 'refused' END AS status
FROM profiles
LEFT JOIN (SELECT *, {to_utc("decided_at")} AS decided FROM consent_events WHERE purpose = 'analytics')
    ON profile_id = uuid AND decided <= msg_time
QUALIFY row_number() OVER (PARTITION BY {POSITION_COLUMNS_SQL} ORDER BY decided DESC, consent_id DESC) = 1
"""

CONSENT_DAILY_TOTALS = f"""
WITH dated AS (
    SELECT *, {to_utc("decided_at")}::DATE AS day FROM consent_events
    WHERE profile_id IS NOT NULL AND purpose IS NOT NULL
), standings AS (
    SELECT d.purpose, d.day, e.profile_id,
           arg_max(e.is_granted IS TRUE, (e.decided_at, e.consent_id)) AS today,
           arg_max(e.is_granted IS TRUE, (e.decided_at, e.consent_id)) FILTER (e.day < d.day) IS TRUE AS yesterday
    FROM (SELECT DISTINCT purpose, day FROM dated) d JOIN dated e ON e.purpose = d.purpose AND e.day <= d.day
    GROUP BY d.purpose, d.day, e.profile_id
)
SELECT purpose, day AS decision_date, count(*) FILTER (today) AS consenting,
       count(*) FILTER (today AND NOT yesterday) AS gained, count(*) FILTER (yesterday AND NOT today) AS lost
FROM standings GROUP BY purpose, day
"""

STREAM_CONSENT_GATE = f"""{TOPIC_CTES}
SELECT uuid AS id, consent_id, nat AS nationality, country, dob_age AS age
FROM current_profiles JOIN {_GRANTS} ON profile_id = uuid
"""
