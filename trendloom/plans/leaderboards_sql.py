"""DuckDB SQL equivalents of the queries in :mod:`trendloom.plans.leaderboards`."""

from trendloom.plans.shared_sql import LATEST_RECORDS_CTE, RECORDS_CTE

TOP_VIDEOS_BY_LIKES = """
SELECT row_number() OVER (ORDER BY likes DESC, seq)::INT AS place,
       seq, video_id, title, category, likes, views, comments
FROM video_records QUALIFY place <= 10
"""

HOURLY_TOP_VIDEOS_BY_VIEWS = f"""
WITH {RECORDS_CTE}
SELECT date_trunc('hour', ingest_ts) AS hour_start,
       row_number() OVER (PARTITION BY hour_start ORDER BY views DESC, seq)::INT AS place,
       seq, video_id, title, category, likes, views, comments
FROM records QUALIFY place <= 10
"""

TOP_CATEGORIES = """
SELECT category, row_number() OVER (ORDER BY sum(views) DESC, category)::INT AS place,
       sum(views)::BIGINT AS total_views, count(*) AS records
FROM video_records GROUP BY category
"""

TOP_DISTINCT_VIDEOS = f"""
WITH {LATEST_RECORDS_CTE}
SELECT category, metric,
       row_number() OVER (PARTITION BY category, metric ORDER BY score DESC, video_id)::INT AS place,
       video_id, title, views, likes, comments
FROM (SELECT *, unnest(['views', 'likes']) AS metric, unnest([views, likes]) AS score FROM records)
QUALIFY place <= 10
"""

CATEGORY_VIEW_GAINS = f"""
WITH {RECORDS_CTE},
gains AS (
    SELECT *, views - lag(views, 1, 0) OVER (PARTITION BY video_id ORDER BY ingest_ts, seq) AS gain
    FROM records
)
SELECT ingest_ts::DATE AS ingest_day, category, count(DISTINCT video_id) AS videos,
       sum(views)::BIGINT AS summed_views, sum(gain)::BIGINT AS gained_views
FROM gains GROUP BY 1, 2
"""

FASTEST_GROWING_VIDEOS = f"""
WITH {RECORDS_CTE},
growth AS (
    SELECT video_id, last(category ORDER BY ingest_ts, seq) AS category,
           last(views ORDER BY ingest_ts, seq) - first(views ORDER BY ingest_ts, seq) AS gained_views,
           date_diff('second', min(ingest_ts), max(ingest_ts)) AS span_seconds,
           3600 * gained_views::DOUBLE / nullif(span_seconds, 0) AS views_per_hour
    FROM records GROUP BY video_id
)
SELECT category,
       row_number() OVER (PARTITION BY category ORDER BY views_per_hour DESC, video_id)::INT AS place,
       video_id, gained_views, span_seconds, views_per_hour
FROM growth WHERE gained_views > 0 AND span_seconds > 0 QUALIFY place <= 10
"""

UPSERT_LATEST_VIDEOS = f"""
WITH {RECORDS_CTE}
SELECT video_id, seq AS last_seq, min(ingest_ts) OVER (PARTITION BY video_id) AS first_ts,
       ingest_ts AS last_ts, count(*) OVER (PARTITION BY video_id) AS sightings,
       title, channel, hashtags, category, views, likes, comments
FROM records QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY ingest_ts DESC, seq DESC) = 1
"""
