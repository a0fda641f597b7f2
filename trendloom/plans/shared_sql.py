"""Common table expressions (CTEs) shared by the DuckDB queries."""

RECORDS_CTE = """
records AS (SELECT * REPLACE (make_timestamp(epoch_us(ingest_ts)) AS ingest_ts) FROM video_records)
"""

BATCHED_RECORDS_CTE = """
records AS (
    SELECT * REPLACE (make_timestamp(epoch_us(ingest_ts)) AS ingest_ts),
           (row_number() OVER (ORDER BY seq) - 1) // 25 AS batch_id
    FROM video_records
    QUALIFY batch_id < count(*) OVER () // 25
)
"""

LATEST_RECORDS_CTE = """
records AS (
    SELECT * FROM video_records
    QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY ingest_ts DESC, seq DESC) = 1
)
"""

TAGS_CTE = """
tags AS (
    SELECT * FROM (
        SELECT *, unnest(hashtags) AS hashtag, (generate_subscripts(hashtags, 1) - 1)::INT AS pos
        FROM records
    ) WHERE hashtag IS NOT NULL
)
"""

IS_ASCII = "regexp_full_match(hashtag, '[A-Za-z0-9_]+')"

TOTALS = """
sum(views)::BIGINT AS total_views, sum(likes)::BIGINT AS total_likes,
sum(comments)::BIGINT AS total_comments
"""

OCCURRENCES_CTE = f"""
{TAGS_CTE},
occurrences AS (
    SELECT *, lower(hashtag) AS token FROM (
        SELECT *, false AS is_default FROM tags
        UNION ALL
        SELECT *, 'none', 0, true FROM records WHERE seq NOT IN (SELECT seq FROM tags)
    )
)
"""

# Hash each token's UTF-8 bytes to a slot from 0 to 99 with MurmurHash3 (x86, 32-bit, seed 42).
HASHED_CTE = f"""
{OCCURRENCES_CTE},
token_words AS (
    SELECT token, strlen(token) AS size, hex(encode(token)) || '00000000' AS digits,
           [('0x' || digits[i + 7:i + 8] || digits[i + 5:i + 6]
                  || digits[i + 3:i + 4] || digits[i + 1:i + 2])::BIGINT::HUGEINT
            FOR i IN range(0, 2 * size + 1, 8)] AS words
    FROM (SELECT DISTINCT token FROM occurrences)
),
mixed_words AS (
    SELECT token, size, [(k * 32768 + k // 131072) * 461845907 % 4294967296
                         FOR k IN [w * 3432918353 % 4294967296 FOR w IN words]] AS words
    FROM token_words
),
folded_words AS (
    SELECT token, xor(xor(list_reduce(
        list_prepend(42::HUGEINT, words[1:size // 4]),
        lambda h, k: ((xor(h, k) * 8192 + xor(h, k) // 524288) * 5 + 3864292196) % 4294967296
    ), words[size // 4 + 1]), size::HUGEINT) AS h0
    FROM mixed_words
),
token_hashes AS (
    SELECT token, xor(h0, h0 // 65536) * 2246822507 % 4294967296 AS h1,
           xor(h1, h1 // 8192) * 3266489909 % 4294967296 AS h2, xor(h2, h2 // 65536) AS h3,
           h3 - h3 // 2147483648 * 4294967296 AS signed
    FROM folded_words
),
hashed AS (
    SELECT occurrences.*, ((signed % 100 + 100) % 100)::INT AS slot
    FROM occurrences JOIN token_hashes USING (token)
)
"""

CATEGORIES_CTE = """
categories AS (
    SELECT item ->> '$.id' AS category_id, arg_max(item ->> '$.snippet.title', [seq, pos]) AS category
    FROM (
        SELECT seq, unnest(items) AS item, generate_subscripts(items, 1) AS pos
        FROM (SELECT seq, try_cast(body AS JSON) -> '$.items[*]' AS items FROM category_responses)
    )
    WHERE (item ->> '$.id') IS NOT NULL AND (item ->> '$.snippet.title') IS NOT NULL
    GROUP BY 1
)
"""

DETAILS_CTE = r"""
raw_details AS (
    SELECT seq, make_timestamp(epoch_us(ingest_ts)) AS ingest_ts, search_seq, requested_id, doc,
           doc ->> '$.items[0].id' AS video_id,
           doc ->> '$.items[0].snippet.title' AS title,
           doc ->> '$.items[0].snippet.publishedAt' AS published_at,
           doc ->> '$.items[0].snippet.channelTitle' AS channel,
           doc ->> '$.items[0].snippet.description' AS description,
           doc ->> '$.items[0].snippet.categoryId' AS category_id,
           doc ->> '$.items[0].statistics.viewCount' AS view_count,
           doc ->> '$.items[0].statistics.likeCount' AS like_count,
           doc ->> '$.items[0].statistics.commentCount' AS comment_count
    FROM (SELECT DISTINCT *, try_cast(body AS JSON) AS doc FROM detail_responses)
),
details AS (
    SELECT *, regexp_extract_all(coalesce(description, ''), '#([\pL\pN_]+)', 1) AS hashtags,
           [CASE WHEN c IS NULL THEN 0
                 WHEN regexp_full_match(c, ' *[+-]?[0-9]+ *') THEN try_cast(c AS BIGINT) END
            FOR c IN [view_count, like_count, comment_count]] AS counters,
           CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
                WHEN (doc ->> '$.items[0]') IS NULL THEN 'no_item'
                WHEN (doc ->> '$.items[0].snippet') IS NULL THEN 'no_snippet'
                WHEN (doc ->> '$.items[0].statistics') IS NULL THEN 'no_statistics'
                WHEN video_id || title || published_at || channel IS NULL THEN 'missing_field'
                WHEN list_count(counters) < 3 THEN 'bad_counter' END AS reject_reason
    FROM raw_details
)
"""

VIDEOS_CTE = f"""
{CATEGORIES_CTE}, {DETAILS_CTE},
videos AS (
    SELECT seq, ingest_ts, video_id, title, published_at, channel,
           coalesce(description, '') AS description, hashtags,
           coalesce(category, 'Unknown') AS category,
           counters[1] AS views, counters[2] AS likes, counters[3] AS comments
    FROM details LEFT JOIN categories USING (category_id)
    WHERE reject_reason IS NULL
)
"""

DELIVERIES_CTE = """
payloads AS (
    SELECT partition_id, msg_offset, make_timestamp(epoch_us(ingest_ts)) AS ingest_ts, payload,
           try_cast(try(decode(payload)) AS JSON) AS doc
    FROM topic_messages
),
verdicts AS (
    SELECT *,
           [CASE WHEN json_type(c) IN ('BIGINT', 'UBIGINT') THEN try_cast(c::VARCHAR AS BIGINT) END
            FOR c IN json_extract(doc, ['$.views', '$.likes', '$.comments'])] AS counters,
           CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_payload'
                WHEN (doc ->> '$.video_id') IS NULL THEN 'no_video_id'
                WHEN list_count(counters) < 3 THEN 'bad_counter' END AS reject_reason,
           CASE WHEN reject_reason IS NULL THEN doc END AS video
    FROM payloads
),
deliveries AS (
    SELECT partition_id, msg_offset, ingest_ts, payload, reject_reason,
           video ->> '$.video_id' AS video_id, video ->> '$.title' AS title,
           video ->> '$.published_at' AS published_at, video ->> '$.channel' AS channel,
           video ->> '$.description' AS description, (video -> '$.hashtags')::VARCHAR[] AS hashtags,
           video ->> '$.category' AS category, (video ->> '$.views')::BIGINT AS views,
           (video ->> '$.likes')::BIGINT AS likes, (video ->> '$.comments')::BIGINT AS comments
    FROM verdicts
)
"""

SAVED_ROWS_CTE = """
saved AS (
    SELECT DISTINCT * EXCLUDE (saved_ts) FROM report_archive
    WHERE log_name IN ('sliding_window_metrics', 'top_videos_by_likes', 'top_videos_by_views',
                       'top_categories', 'top_hashtags')
)
"""

CATEGORY_LOG_CTE = """
category_log AS (
    SELECT batch_id, category, sum(views)::BIGINT AS total_views,
           row_number() OVER (PARTITION BY batch_id ORDER BY sum(views) DESC, category)::INT AS row_no
    FROM records GROUP BY batch_id, category
)
"""
