"""DuckDB reference SQL for the queries in :mod:`trendloom.plans.ingest`."""

from trendloom.plans.shared_sql import CATEGORIES_CTE, DETAILS_CTE, TAGS_CTE, VIDEOS_CTE

_HITS_CTE = """
hits AS (
    SELECT DISTINCT seq AS search_seq, (pos - 1)::INT AS hit_pos,
           make_timestamp(epoch_us(ingest_ts)) AS ingest_ts, item ->> '$.id.videoId' AS video_id
    FROM (
        SELECT seq, ingest_ts, unnest(items) AS item, generate_subscripts(items, 1) AS pos
        FROM (SELECT *, try_cast(body AS JSON) -> '$.items[*]' AS items FROM search_responses)
    )
    WHERE video_id IS NOT NULL
)
"""

_ELIGIBLE_CTE = r"""
eligible AS (
    SELECT video_id, make_timestamp(epoch_us(max(try_cast(published_at AS TIMESTAMPTZ)))) AS published_ts
    FROM video_catalog
    WHERE kind = 'video' AND region_code = 'US' AND lang = 'en' AND regexp_full_match(
        published_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)'
    )
    GROUP BY video_id HAVING published_ts IS NOT NULL
)
"""

_FIRST_SEEN_CTE = f"""
{TAGS_CTE},
new_tags AS (
    SELECT seq, list(hashtag ORDER BY pos) AS kept
    FROM (SELECT * FROM tags QUALIFY row_number() OVER (PARTITION BY hashtag ORDER BY seq, pos) = 1)
    GROUP BY seq
),
published AS (
    SELECT records.* REPLACE (coalesce(kept, []) AS hashtags)
    FROM records LEFT JOIN new_tags USING (seq)
)
"""

CATEGORY_DIMENSION = f"WITH {CATEGORIES_CTE} SELECT * FROM categories"

SEARCH_HIT_ROWS = f"WITH {_HITS_CTE} SELECT * FROM hits"

VIDEO_DETAIL_ROWS = f"""
WITH {DETAILS_CTE}
SELECT * EXCLUDE (search_seq, requested_id, doc) FROM raw_details
WHERE (doc ->> '$.items[0]') IS NOT NULL
"""

EXTRACT_HASHTAGS = f"""
WITH {DETAILS_CTE}, records AS (SELECT seq, hashtags FROM details), {TAGS_CTE}
SELECT seq, pos, hashtag FROM tags
"""

VALIDATE_VIDEO_DETAILS = (
    f"WITH {DETAILS_CTE} SELECT seq, requested_id, reject_reason FROM details"
)

NORMALIZE_VIDEOS = f"WITH {VIDEOS_CTE} SELECT * FROM videos"

HITS_WITH_DETAILS = f"""
WITH {_HITS_CTE}, {DETAILS_CTE},
newest AS (
    SELECT * FROM details WHERE reject_reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY requested_id ORDER BY seq DESC) = 1
)
SELECT hits.search_seq, hit_pos, hits.video_id, seq AS detail_seq, title, channel,
       counters[1] AS views
FROM hits JOIN newest ON requested_id = hits.video_id
"""

POLL_YIELD_REPORT = f"""
WITH {_HITS_CTE}, {DETAILS_CTE},
listed AS (
    SELECT search_seq, video_id AS requested_id, count(*) AS hits,
           search_seq = min(search_seq) OVER (PARTITION BY video_id) AS is_new
    FROM hits GROUP BY search_seq, video_id
),
answers AS (
    SELECT search_seq, requested_id, reject_reason IS NULL AS is_valid FROM details
    QUALIFY row_number() OVER (PARTITION BY search_seq, requested_id ORDER BY seq DESC) = 1
)
SELECT search_seq, coalesce(sum(hits), 0)::BIGINT AS hits, count(requested_id) AS videos,
       count(*) FILTER (is_new) AS new_videos, count(is_valid) AS answered,
       count(*) FILTER (is_valid) AS accepted
FROM (SELECT DISTINCT seq AS search_seq FROM search_responses)
LEFT JOIN listed USING (search_seq) LEFT JOIN answers USING (search_seq, requested_id)
GROUP BY search_seq
"""

NEWEST_CANDIDATES = f"""
WITH {_ELIGIBLE_CTE}
SELECT row_number() OVER (ORDER BY published_ts DESC, video_id)::INT AS place, *
FROM eligible QUALIFY place <= 150
"""

CATALOG_COVERAGE = f"""
WITH {_ELIGIBLE_CTE}, {_HITS_CTE}
SELECT date_trunc('hour', published_ts) AS hour_start, count(*) AS eligible,
       count(hit) AS found, count(*) - count(hit) AS missed
FROM eligible LEFT JOIN (SELECT DISTINCT video_id, 1 AS hit FROM hits) USING (video_id)
GROUP BY 1
"""

INGEST_AND_PUBLISH_VIDEOS = f"""
WITH {_HITS_CTE}, {VIDEOS_CTE},
answers AS (SELECT search_seq, requested_id, max(seq) AS seq FROM details GROUP BY ALL),
records AS (
    SELECT row_number() OVER (ORDER BY hits.search_seq, hit_pos) AS seq, hits.search_seq, hit_pos,
           videos.* EXCLUDE (seq, ingest_ts)
    FROM hits
    JOIN answers ON answers.search_seq = hits.search_seq AND requested_id = hits.video_id
    JOIN videos ON videos.seq = answers.seq
),
{_FIRST_SEEN_CTE}
SELECT * EXCLUDE (seq) FROM published
"""

STREAM_INGEST_AND_PUBLISH = f"""
WITH {VIDEOS_CTE}, records AS (SELECT * FROM videos), {_FIRST_SEEN_CTE} SELECT * FROM published
"""

STREAM_HIT_OUTCOMES = f"""
WITH {_HITS_CTE}, {DETAILS_CTE}
SELECT hits.search_seq, hit_pos, hits.video_id, count(seq) AS attempts, max(seq) AS detail_seq,
       CASE WHEN attempts = 0 THEN 'waiting'
            WHEN arg_max(reject_reason IS NULL, seq) THEN 'accepted' ELSE 'rejected' END AS outcome
FROM hits LEFT JOIN details ON details.search_seq = hits.search_seq AND requested_id = hits.video_id
GROUP BY hits.search_seq, hit_pos, hits.video_id
"""
