"""DuckDB SQL equivalents of the batch queries in :mod:`trendloom.plans.reports`."""

from trendloom.plans.shared_sql import (
    BATCHED_RECORDS_CTE,
    CATEGORY_LOG_CTE,
    IS_ASCII,
    SAVED_ROWS_CTE,
    TAGS_CTE,
)

BACKFILL_BATCH_REPORTS = f"""
WITH {BATCHED_RECORDS_CTE}, {TAGS_CTE}, {CATEGORY_LOG_CTE},
clocked AS (SELECT *, max(epoch_us(ingest_ts) // 1000000) OVER (ORDER BY seq) AS clock FROM records),
batch_ends AS (SELECT batch_id, max(seq) AS end_seq, max(clock) AS end_clock FROM clocked GROUP BY 1),
logs AS (
    SELECT batch_ends.batch_id, 'sliding_window_metrics' AS log_name, 1 AS row_no,
           sum(views)::BIGINT AS views, sum(likes)::BIGINT AS likes, sum(comments)::BIGINT AS comments
    FROM batch_ends JOIN clocked ON seq <= end_seq AND clock > end_clock - 3600 GROUP BY 1
    UNION ALL BY NAME
    SELECT batch_id, 'top_videos_by_likes' AS log_name, title, category, views, likes, comments,
           row_number() OVER (PARTITION BY batch_id ORDER BY likes DESC, seq) AS row_no
    FROM records QUALIFY row_no <= 10
    UNION ALL BY NAME
    SELECT batch_id, 'top_videos_by_views' AS log_name, title, category, views, likes, comments,
           row_number() OVER (PARTITION BY batch_id ORDER BY views DESC, seq) AS row_no
    FROM records QUALIFY row_no <= 10
    UNION ALL BY NAME
    SELECT batch_id, 'top_categories' AS log_name, row_no, category, total_views AS views
    FROM category_log
    UNION ALL BY NAME
    SELECT batch_id, 'top_hashtags' AS log_name, hashtag,
           row_number() OVER (PARTITION BY batch_id ORDER BY seq, pos) AS row_no
    FROM tags WHERE {IS_ASCII} QUALIFY row_no <= 10
)
SELECT batch_id, log_name, row_no::INT AS row_no, title, category, hashtag, views, likes, comments
FROM logs
"""

CONTINUE_CATEGORY_LOG = f"""
WITH {BATCHED_RECORDS_CTE}, {CATEGORY_LOG_CTE}, {SAVED_ROWS_CTE}
SELECT batch_id, row_no, category, views AS total_views, false AS is_new
FROM saved WHERE log_name = 'top_categories'
UNION ALL
SELECT batch_id + (SELECT coalesce(max(batch_id) + 1, 0) FROM report_archive),
       row_no, category, total_views, true
FROM category_log
"""

RESULT_LOG_AUDIT = """
SELECT batch_id,
       count(DISTINCT row_no) FILTER (log_name = 'sliding_window_metrics') AS metric_rows,
       count(DISTINCT row_no) FILTER (log_name = 'top_videos_by_likes') AS likes_rows,
       count(DISTINCT row_no) FILTER (log_name = 'top_videos_by_views') AS views_rows,
       count(DISTINCT row_no) FILTER (log_name = 'top_categories') AS category_rows,
       count(DISTINCT row_no) FILTER (log_name = 'top_hashtags') AS hashtag_rows,
       count(*) - count(DISTINCT (log_name, row_no)) AS repeated_rows,
       metric_rows = 1 AND likes_rows = 10 AND views_rows = 10 AND category_rows >= 1 AS is_complete
FROM report_archive GROUP BY batch_id
"""
