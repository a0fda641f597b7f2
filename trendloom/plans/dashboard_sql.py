"""DuckDB reference SQL for the queries in :mod:`trendloom.plans.dashboard`."""

from trendloom.plans.shared_sql import CATEGORY_LOG_CTE, SAVED_ROWS_CTE, VIDEOS_CTE

_RECENT_CTE = f"""
{SAVED_ROWS_CTE},
recent AS (
    SELECT log_name,
           row_number() OVER (PARTITION BY log_name ORDER BY batch_id DESC, row_no DESC)::INT AS recency,
           * EXCLUDE (log_name)
    FROM saved QUALIFY recency <= if(log_name = 'sliding_window_metrics', 1, 10)
)
"""

DASHBOARD_PAGES = f"""
WITH {_RECENT_CTE}
SELECT log_name,
       row_number() OVER (
           PARTITION BY log_name
           ORDER BY if(log_name = 'top_categories', views, 0) DESC NULLS LAST, recency
       )::INT AS line_no,
       * EXCLUDE (log_name, recency)
FROM recent
"""

DASHBOARD_LATEST_BATCH = f"""
WITH {SAVED_ROWS_CTE}
SELECT log_name, row_no, batch_id, batch_id < max(batch_id) OVER () AS is_stale,
       title, category, hashtag, views, likes, comments
FROM saved QUALIFY batch_id = max(batch_id) OVER (PARTITION BY log_name)
"""

DASHBOARD_WORD_CLOUD = f"""
WITH {_RECENT_CTE}
SELECT lower(hashtag) AS hashtag, count(*) AS uses, count(*) / max(count(*)) OVER () AS weight
FROM recent WHERE log_name = 'top_hashtags' AND hashtag IS NOT NULL GROUP BY 1
"""

STREAM_DASHBOARD_REFRESH = f"WITH {_RECENT_CTE} SELECT * FROM recent"

RESPONSES_TO_DASHBOARD = f"""
WITH {VIDEOS_CTE},
records AS (
    SELECT *, (row_number() OVER (ORDER BY seq) - 1) // 25 AS batch_id FROM videos
    QUALIFY batch_id < count(*) OVER () // 25
),
{CATEGORY_LOG_CTE}
SELECT row_number() OVER (ORDER BY total_views DESC, batch_id DESC, row_no DESC)::INT AS line_no,
       batch_id, category, total_views
FROM (SELECT * FROM category_log ORDER BY batch_id DESC, row_no DESC LIMIT 10)
"""
