"""DuckDB reference queries for the `dashboards` jobs with their default settings."""

from string import ascii_lowercase, ascii_uppercase

from rosterline.plans.shared_sql import (
    TOPIC_CTES,
    age_band,
    select_chart_points,
    extract_domain,
    parse_date_prefix,
    mean,
)

DASHBOARD_REPORT = f"""
SELECT *, row_number() OVER (
           PARTITION BY panel ORDER BY if(panel = 'email_domain_counts', value, 0) DESC, label
       )::INT AS sort_no
FROM ({select_chart_points("user_collection")})
"""

DASHBOARD_SUMMARY_REPORT = f"""
SELECT 'nationality' AS dimension, nationality AS label, count(*) AS user_count, {mean("age")} AS avg_age
FROM user_collection GROUP BY ALL
UNION ALL SELECT 'country', country, count(*), {mean("age")} FROM user_collection GROUP BY ALL
"""

USERS_BY_NATIONALITY = """
SELECT nationality, count(*) AS user_count FROM user_collection WHERE nationality IS NOT NULL
GROUP BY ALL ORDER BY nationality
"""

AVG_AGE_BY_NATIONALITY = f"""
SELECT nationality, {mean("age")} AS avg_age FROM user_collection WHERE nationality IS NOT NULL
GROUP BY ALL ORDER BY nationality
"""

AVG_AGE_BY_COUNTRY = f"""
SELECT country, {mean("age")} AS avg_age FROM user_collection WHERE country IS NOT NULL
GROUP BY ALL ORDER BY country
"""

NATIONALITY_SUMMARY = f"""
SELECT nationality, count(*) AS user_count, {mean("age")} AS avg_age FROM user_collection GROUP BY ALL
"""

COUNTRY_SUMMARY = (
    f"""SELECT country, {mean("age")} AS avg_age FROM user_collection GROUP BY ALL"""
)

EMAIL_DOMAIN_COUNTS = f"""
SELECT {extract_domain()} AS email_domain, count(*) AS count FROM user_collection GROUP BY 1 ORDER BY 2 DESC, 1
"""

EMAIL_DOMAIN_SHARE = f"""
SELECT *, count / (SELECT count(*) FROM user_collection) AS share FROM ({EMAIL_DOMAIN_COUNTS})
"""

TOP_DOMAINS_PER_COUNTRY = f"""
SELECT country, row_number() OVER (PARTITION BY country ORDER BY user_count DESC, email_domain)::INT AS rank_no,
       email_domain, user_count, user_count / sum(user_count) OVER (PARTITION BY country) AS share
FROM (SELECT country, {extract_domain()} AS email_domain, count(*) AS user_count
      FROM user_collection WHERE country IS NOT NULL GROUP BY ALL)
QUALIFY rank_no <= 5
"""

COUNTRY_MAP_AGES = f"""
WITH placed AS (
    SELECT country, age, (
        SELECT min(map_code) FROM map_countries
        WHERE translate(trim(spelling, ' '), '{ascii_uppercase}', '{ascii_lowercase}')
            = translate(trim(country, ' '), '{ascii_uppercase}', '{ascii_lowercase}')
    ) AS map_code
    FROM user_collection WHERE country IS NOT NULL
)
SELECT map_code, if(map_code IS NULL, country, NULL) AS unplaced_name, count(*) AS user_count,
       {mean("age")} AS avg_age
FROM placed GROUP BY ALL
"""

DISTINCT_USER_SUMMARY = f"""
SELECT nationality, count(*) AS documents, {mean("age")} AS avg_age_documents,
       count(*) FILTER (represents) AS people, {mean("if(represents, age, NULL)")} AS avg_age_people
FROM (SELECT *, email IS NULL OR doc_id = max(doc_id) OVER (PARTITION BY email) AS represents
      FROM user_collection)
GROUP BY nationality
"""

INCREMENTAL_SUMMARY_MERGE = f"""{TOPIC_CTES}
SELECT nationality, country, count(*) AS user_count, count(*) FILTER (is_new) AS new_count,
       {mean("age")} AS avg_age
FROM (SELECT nationality, country, age, false AS is_new FROM user_collection
      UNION ALL SELECT nationality, country, age, true FROM new_documents)
GROUP BY nationality, country
"""

AGE_GENDER_PYRAMID = f"""
SELECT *, accounts / sum(accounts) OVER (PARTITION BY nationality) AS share
FROM (SELECT nationality, gender, {age_band(10)} AS age_band, count(*) AS accounts
      FROM user_profiles GROUP BY ALL)
"""

LOCATION_ROLLUP = f"""
SELECT CASE grouping(country, state, city)
           WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'country' ELSE 'world' END AS level,
       country, state, city, count(*) AS accounts, count(DISTINCT nationality) AS nationalities,
       {mean("age")} AS avg_age
FROM user_profiles GROUP BY ROLLUP (country, state, city)
"""

REGISTRATION_COHORTS = f"""
SELECT *, sum(registrations) OVER (PARTITION BY nationality ORDER BY cohort_month)::BIGINT AS total_so_far
FROM (SELECT nationality, date_trunc('month', {parse_date_prefix("inscription")})::DATE AS cohort_month,
             count(*) AS registrations
      FROM user_profiles GROUP BY ALL)
WHERE cohort_month IS NOT NULL
"""
