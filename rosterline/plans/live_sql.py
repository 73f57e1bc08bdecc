"""DuckDB reference queries for the `live` jobs with their default settings."""

from rosterline.plans.shared_sql import TOPIC_CTES, select_chart_points, mean, to_utc

STREAM_RUNNING_SUMMARY = f"""{TOPIC_CTES}
SELECT nationality, count(*) AS user_count, {mean("age")} AS avg_age FROM new_documents GROUP BY ALL
"""

STREAM_SLIDING_ARRIVALS = f"""{TOPIC_CTES}
SELECT time_bucket(INTERVAL 15 MINUTE, msg_time) - to_minutes(minutes_back) AS window_start,
       nat AS nationality, count(*) AS user_count, {mean("dob_age")} AS avg_age
FROM (SELECT *, unnest([0, 15, 30, 45]) AS minutes_back FROM profiles)
GROUP BY ALL
"""

STREAM_QUALITY_MONITOR = f"""{TOPIC_CTES}
SELECT *, bad_documents / nullif(documents, 0) AS bad_share, bad_documents * 10 > documents AS is_alert
FROM (SELECT date_trunc('hour', {to_utc("m.msg_time")}) AS hour_start,
             count(DISTINCT (msg_partition, msg_offset)) AS messages, count(document) AS documents,
             count(document) FILTER (coalesce(len(results), 0) = 0) AS bad_documents
      FROM profile_messages m LEFT JOIN envelopes USING (msg_partition, msg_offset)
      GROUP BY 1)
"""

STREAM_DASHBOARD = f"""{TOPIC_CTES}, everything AS (
    SELECT email, nationality, country, age FROM user_collection UNION ALL SELECT * FROM new_documents
) {select_chart_points("everything")}
"""

STREAM_CURRENT_USER_SUMMARY = f"""{TOPIC_CTES}
SELECT country, count(*) AS accounts, {mean("dob_age")} AS avg_age FROM current_profiles GROUP BY ALL
"""

STREAM_PRODUCER_SESSIONS = f"""{TOPIC_CTES}, instants AS (
    SELECT producer, {to_utc("msg_time")} AS sent, count(*) AS messages,
           sum(coalesce(octet_length(msg_value), 0)) AS size
    FROM payloads WHERE producer IS NOT NULL GROUP BY ALL
), silences AS (
    SELECT *, epoch_us(sent) - epoch_us(lag(sent) OVER (PARTITION BY producer ORDER BY sent)) AS silence
    FROM instants
), numbered AS (
    SELECT *, count(*) FILTER (silence > 300000000) OVER (PARTITION BY producer ORDER BY sent) AS session_no
    FROM silences
)
SELECT producer, min(sent) AS first_time, max(sent) AS last_time, sum(messages)::BIGINT AS messages,
       sum(size)::BIGINT AS payload_bytes
FROM numbered GROUP BY producer, session_no
"""
