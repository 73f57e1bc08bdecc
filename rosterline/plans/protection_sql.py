"""DuckDB reference queries for the `protection` jobs with default settings."""

from rosterline.plans.shared_sql import age_band, extract_domain, parse_date_prefix
from rosterline.schemas import ACCOUNT_COLUMNS, DOCUMENT_COLUMNS

RETENTION_EXPIRY = f"""SELECT * FROM user_profiles WHERE {parse_date_prefix("inscription")} >= DATE '2014-02-03'"""

COLLECTION_RETENTION = """
SELECT doc_id, inserted_at, if(inserted_at < TIMESTAMP '2023-02-01', NULL, email) AS email,
       nationality, country, age, inserted_at < TIMESTAMP '2023-02-01' AS is_anonymised
FROM (SELECT *, make_timestamp(try_cast('0x' || left(doc_id, 8) AS BIGINT) * 1000000) AS inserted_at
      FROM user_collection WHERE regexp_matches(doc_id, '^[0-9a-fA-F]{8}'))
WHERE inserted_at >= TIMESTAMP '2022-02-01'
"""

COLLECTION_MINIMISATION = f"""
SELECT doc_id, {extract_domain()} AS email_domain, nationality, country, age FROM user_collection
"""

ANONYMISE_PROFILES = f"""
SELECT sha256('release-1:' || id) AS id, sha256('release-1:' || username) AS username,
       gender, nationality, country, {age_band(10)} AS age
FROM user_profiles
"""

K_ANONYMOUS_RELEASE = f"""
WITH at_0 AS (
    SELECT *, count(*) OVER (PARTITION BY gender, {age_band(5)}, country, state, city) >= 5 AS fits_0
    FROM user_profiles
), at_1 AS (
    SELECT *, count(*) OVER (PARTITION BY gender, {age_band(10)}, country, state) >= 5 AS fits_1
    FROM at_0 WHERE NOT fits_0
), at_2 AS (
    SELECT *, count(*) OVER (PARTITION BY gender, {age_band(10)}, country) >= 5 AS fits_2
    FROM at_1 WHERE NOT fits_1
)
SELECT 0 AS level, gender, {age_band(5)} AS age_band, country, state, city, count(*) AS accounts
FROM at_0 WHERE fits_0 GROUP BY ALL
UNION ALL SELECT 1, gender, {age_band(10)}, country, state, NULL, count(*) FROM at_1 WHERE fits_1 GROUP BY ALL
UNION ALL SELECT 2, gender, {age_band(10)}, country, NULL, NULL, count(*) FROM at_2 WHERE fits_2 GROUP BY ALL
UNION ALL SELECT 3, NULL, {age_band(20)}, NULL, NULL, NULL, count(*) FROM at_2 WHERE NOT fits_2
          GROUP BY ALL HAVING count(*) >= 5
"""

PRIVACY_AUDIT = "UNION ALL".join(
    f"""
SELECT '{store}' AS store, '{name}' AS column_name, count("{name}") AS non_null,
       count(*) FILTER (regexp_full_match("{name}", '[0-9a-f]{{64}}')) AS hashed,
       count(*) FILTER (regexp_matches("{name}", '[[:alnum:]]@[[:alnum:]]')) AS raw_email
FROM {store}
"""
    for store, columns in (
        ("user_profiles", ACCOUNT_COLUMNS),
        ("user_collection", DOCUMENT_COLUMNS),
    )
    for name in columns
    if name != "age"
)

REIDENTIFICATION_RISK = """
SELECT country, count(*) AS accounts, count(*) FILTER (alike = 1) AS unique_accounts,
       count(*) FILTER (alike < 5) AS accounts_below_5, count(*) FILTER (is_reversible) AS reversible_emails
FROM (SELECT country, count(*) OVER (PARTITION BY country, city, gender, left(birthday, 4)) AS alike,
             email IN (SELECT sha256(email) FROM user_collection) AS is_reversible
      FROM user_profiles)
GROUP BY country
"""

AUDIT_SAMPLE = """
SELECT id, country, count(*) OVER (PARTITION BY country) AS stratum_size,
       row_number() OVER (PARTITION BY country ORDER BY sha256('audit-2024-02:' || id), id) AS draw_no
FROM user_profiles QUALIFY draw_no <= ceil(stratum_size / 100)
"""
