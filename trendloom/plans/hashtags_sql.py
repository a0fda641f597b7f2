"""DuckDB reference SQL for the exact (non-approximate) queries in :mod:`trendloom.plans.hashtags`."""

from trendloom.plans.shared_sql import (
    BATCHED_RECORDS_CTE,
    IS_ASCII,
    OCCURRENCES_CTE,
    RECORDS_CTE,
    TAGS_CTE,
)

_DAILY_USAGE_CTE = f"""
{RECORDS_CTE}, {TAGS_CTE},
daily AS (
    SELECT ingest_ts::DATE AS ingest_day, lower(hashtag) AS hashtag, count(*) AS uses,
           count(DISTINCT video_id) AS videos
    FROM tags WHERE {IS_ASCII} GROUP BY 1, 2
)
"""

HASHTAG_OCCURRENCES = f"""
WITH {RECORDS_CTE}, {OCCURRENCES_CTE}
SELECT seq, pos, video_id, hashtag, token, is_default, {IS_ASCII} AS is_ascii FROM occurrences
"""

FIRST_SEEN_HASHTAGS = f"""
WITH {RECORDS_CTE}, {TAGS_CTE},
firsts AS (
    SELECT * FROM tags WHERE hashtag NOT IN (SELECT hashtag FROM seen_hashtags)
    QUALIFY row_number() OVER (PARTITION BY hashtag ORDER BY seq, pos) = 1
)
SELECT seq, video_id, coalesce(kept, []) AS hashtags
FROM records
LEFT JOIN (SELECT seq, list(hashtag ORDER BY pos) AS kept FROM firsts GROUP BY seq) USING (seq)
"""

FIRST_SEEN_TAG_LOSS = f"""
WITH {RECORDS_CTE}
SELECT ingest_ts::DATE AS ingest_day, count(*) AS records,
       count(*) FILTER (list_count(records.hashtags) > 0) AS tagged_before,
       count(*) FILTER (len(filtered.hashtags) > 0) AS tagged_after,
       coalesce(sum(list_count(records.hashtags)), 0)::BIGINT AS tags_before,
       sum(len(filtered.hashtags))::BIGINT AS tags_after
FROM records JOIN ({FIRST_SEEN_HASHTAGS}) AS filtered USING (seq)
GROUP BY 1
"""

MERGE_SEEN_HASHTAGS = f"""
WITH {RECORDS_CTE}, {TAGS_CTE}
SELECT hashtag, min(ts) AS first_ts, max(ts) AS last_ts, count(seq) AS uses,
       count(seq) = count(*) AS is_new
FROM (
    SELECT hashtag, ingest_ts AS ts, seq FROM tags
    UNION ALL
    SELECT hashtag, make_timestamp(epoch_us(seen_ts)), NULL FROM seen_hashtags
)
GROUP BY hashtag
"""

HASHTAG_NOVELTY_BY_HOUR = f"""
WITH {RECORDS_CTE}, {TAGS_CTE},
hours AS (
    SELECT date_trunc('hour', ingest_ts) AS hour_start, count(*) AS uses,
           count(DISTINCT hashtag) AS distinct_tags, count(*) FILTER (use_no = 1) AS new_tags
    FROM (SELECT *, row_number() OVER (PARTITION BY hashtag ORDER BY ingest_ts) AS use_no FROM tags)
    GROUP BY 1
)
SELECT *, sum(new_tags) OVER (ORDER BY hour_start)::BIGINT AS known_tags,
       known_tags > 10000 AS over_capacity
FROM hours
"""

TRENDING_HASHTAGS = f"""
WITH {_DAILY_USAGE_CTE}
SELECT ingest_day, row_number() OVER (PARTITION BY ingest_day ORDER BY uses DESC, hashtag)::INT AS place,
       hashtag, uses, videos
FROM daily QUALIFY place <= 10
"""

RISING_HASHTAGS = f"""
WITH {_DAILY_USAGE_CTE},
gains AS (
    SELECT today.ingest_day, today.hashtag, today.videos,
           coalesce(earlier.videos, 0) AS previous_videos, today.videos - previous_videos AS gain
    FROM daily AS today
    LEFT JOIN daily AS earlier
        ON earlier.hashtag = today.hashtag AND earlier.ingest_day = today.ingest_day - 1
)
SELECT ingest_day, row_number() OVER (PARTITION BY ingest_day ORDER BY gain DESC, hashtag)::INT AS place,
       hashtag, videos, previous_videos, gain
FROM gains WHERE gain > 0 AND ingest_day > (SELECT min(ingest_ts)::DATE FROM records)
QUALIFY place <= 10
"""

CATEGORY_CLOUD_WEIGHTS = f"""
WITH {RECORDS_CTE}, {TAGS_CTE}
SELECT category, lower(hashtag) AS hashtag, count(*) AS uses,
       count(*) / max(count(*)) OVER (PARTITION BY category) AS weight
FROM tags GROUP BY 1, 2
"""

BATCH_HASHTAG_TEXT = f"""
WITH {BATCHED_RECORDS_CTE}, {TAGS_CTE},
taken AS (
    SELECT batch_id, list(hashtag ORDER BY seq, pos)[1:10] AS words
    FROM tags WHERE {IS_ASCII} GROUP BY batch_id
)
SELECT batch_id, coalesce(len(words), 0)::INT AS tag_count,
       coalesce(array_to_string(words, ' '), '') AS cloud_text
FROM (SELECT DISTINCT batch_id FROM records) LEFT JOIN taken USING (batch_id)
"""

STREAM_FIRST_SEEN_HASHTAGS = f"""
WITH {RECORDS_CTE}, {TAGS_CTE}
SELECT hashtag, seq, pos, video_id, ingest_ts FROM tags
QUALIFY row_number() OVER (PARTITION BY hashtag ORDER BY seq, pos) = 1
"""

STREAM_EXPIRING_SEEN_HASHTAGS = f"""
WITH RECURSIVE
records AS (
    SELECT seq, hashtags, make_timestamp(max(epoch_us(ingest_ts)) OVER (ORDER BY seq)) AS clock
    FROM video_records
),
{TAGS_CTE},
announced AS (
    SELECT hashtag, min((seq, pos, clock)) AS occurrence FROM tags GROUP BY hashtag
    UNION ALL
    SELECT hashtag, min((seq, pos, clock)) FROM announced JOIN tags USING (hashtag)
    WHERE clock >= occurrence[3] + INTERVAL 24 HOUR GROUP BY hashtag
)
SELECT occurrence[1] AS seq, occurrence[2] AS pos, hashtag, occurrence[3] AS announced_ts
FROM announced
"""
