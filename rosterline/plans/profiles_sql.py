"""DuckDB reference queries for the `profiles` jobs with their default settings."""

from rosterline.plans.ingest_sql import MESSAGE_STREAM_SOURCE
from rosterline.plans.shared_sql import (
    POSITION_COLUMNS_SQL,
    TOPIC_CTES,
    age_on,
    extract_domain,
    parse_date_prefix,
)

DECODE_PAYLOAD = MESSAGE_STREAM_SOURCE

SPLIT_PACKED_MESSAGES = (
    f"{TOPIC_CTES} SELECT msg_partition, msg_offset, line_no, document FROM envelopes"
)

EXPLODE_PROFILES = f"{TOPIC_CTES} SELECT * EXCLUDE (msg_time) FROM profiles"

FLATTEN_PROFILE = f"{TOPIC_CTES} SELECT * EXCLUDE (full_name, email, phone, full_address, age) FROM records"

FULL_NAME = f"{TOPIC_CTES} SELECT {POSITION_COLUMNS_SQL}, full_name FROM records"

FULL_ADDRESS = f"{TOPIC_CTES} SELECT {POSITION_COLUMNS_SQL}, full_address FROM records"

CURATED_PROFILES = f"{TOPIC_CTES} SELECT * FROM records"

FILTER_KEYED_PROFILES = f"{TOPIC_CTES} SELECT * FROM records WHERE id IS NOT NULL"

ANALYTICS_PROJECTION = f"""{TOPIC_CTES}
SELECT {POSITION_COLUMNS_SQL}, email, nat AS nationality, country, dob_age AS age FROM profiles
"""

LATEST_PROFILE_PER_ID = f"""{TOPIC_CTES}
SELECT id, {POSITION_COLUMNS_SQL}, username, nationality, city, country, deliveries FROM current_records
"""

HASH_CONTACT_FIELDS = """
SELECT archive_id, sha256(email) AS email_hash, sha256(phone) AS phone_hash,
       sha256('handover-1:' || email) AS email_salted, sha256('handover-1:' || phone) AS phone_salted
FROM profile_archive
"""

AGE_FROM_BIRTH_DATE = f"""
SELECT archive_id, {parse_date_prefix("dob.date")} AS birth_date, {age_on("dob.date")} AS age_days365,
       (2024 - year(birth_date) - (strftime(birth_date, '%m-%d') > '02-01')::INT)::INT AS age_calendar
FROM profile_archive
"""

EMAIL_DOMAIN = f"SELECT doc_id, {extract_domain()} AS email_domain FROM user_collection"
