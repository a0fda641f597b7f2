"""DuckDB SQL equivalents of the decoding queries in :mod:`trendloom.plans.topic`."""

from trendloom.plans.shared_sql import DELIVERIES_CTE, IS_ASCII, TAGS_CTE, TOTALS

_VALID_MESSAGES_CTE = f"""
{DELIVERIES_CTE}, records AS (SELECT DISTINCT * FROM deliveries WHERE reject_reason IS NULL)
"""

TOPIC_HEALTH_REPORT = f"""
WITH {DELIVERIES_CTE}
SELECT partition_id, count(*) AS deliveries, count(DISTINCT msg_offset) AS messages,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       last_offset - first_offset + 1 - messages AS missing_offsets,
       count(DISTINCT msg_offset) FILTER (reject_reason IS NOT NULL) AS rejected,
       (messages - rejected) // 25 AS full_batches, (messages - rejected) % 25 AS waiting
FROM deliveries GROUP BY partition_id
"""

STREAM_DECODE_MESSAGES = (
    f"WITH {DELIVERIES_CTE} SELECT DISTINCT * EXCLUDE (payload) FROM deliveries"
)

STREAM_UPSERT_VIDEOS = f"""
WITH {_VALID_MESSAGES_CTE}
SELECT video_id, ingest_ts AS last_ts, count(*) OVER (PARTITION BY video_id) AS sightings,
       title, channel, category, views, likes, comments
FROM records
QUALIFY row_number() OVER (
    PARTITION BY video_id ORDER BY ingest_ts DESC, partition_id DESC, msg_offset DESC
) = 1
"""

STREAM_TRENDING_HASHTAGS = f"""
WITH {_VALID_MESSAGES_CTE}, {TAGS_CTE},
hourly AS (
    SELECT date_trunc('hour', ingest_ts) AS hour_start, lower(hashtag) AS hashtag, count(*) AS uses
    FROM tags WHERE {IS_ASCII} GROUP BY 1, 2
)
SELECT hour_start, row_number() OVER (PARTITION BY hour_start ORDER BY uses DESC, hashtag)::INT AS place,
       hashtag, uses
FROM hourly QUALIFY place <= 10
"""

STREAM_CATEGORY_LEADERBOARD = f"""
WITH {_VALID_MESSAGES_CTE}
SELECT category, row_number() OVER (ORDER BY sum(views) DESC, category)::INT AS place,
       count(*) AS messages, {TOTALS}
FROM (SELECT * REPLACE (coalesce(category, 'Unknown') AS category) FROM records)
GROUP BY category
"""
