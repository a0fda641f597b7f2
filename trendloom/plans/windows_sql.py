"""DuckDB SQL equivalents of the exact queries in :mod:`trendloom.plans.windows`."""

from trendloom.plans.shared_sql import RECORDS_CTE, TOTALS

# Sum the preceding 3,599 seconds plus the current second's records up to the current row.
_TRAILING_TOTALS_TEMPLATE = """
WITH seconds AS (SELECT *, epoch_us(ingest_ts) // 1000000 AS second FROM video_records)
SELECT {columns}, count(*) OVER earlier + count(*) OVER own AS records,
       (coalesce(sum(views) OVER earlier, 0) + sum(views) OVER own)::BIGINT AS total_views,
       (coalesce(sum(likes) OVER earlier, 0) + sum(likes) OVER own)::BIGINT AS total_likes,
       (coalesce(sum(comments) OVER earlier, 0) + sum(comments) OVER own)::BIGINT AS total_comments
FROM seconds
WINDOW earlier AS (PARTITION BY {scope} ORDER BY second RANGE BETWEEN 3599 PRECEDING AND 1 PRECEDING),
       own AS (PARTITION BY {scope}, second ORDER BY seq)
"""

TRAILING_HOUR_TOTALS = _TRAILING_TOTALS_TEMPLATE.format(columns="seq", scope="true")

CHANNEL_TRAILING_TOTALS = _TRAILING_TOTALS_TEMPLATE.format(
    columns="seq, channel", scope="channel"
)

COUNT_BATCHES = """
SELECT seq, n // 25 AS batch_id, (n % 25 + 1)::INT AS row_no,
       count(*) OVER (PARTITION BY n // 25) = 25 AS is_full
FROM (SELECT seq, row_number() OVER (ORDER BY seq) - 1 AS n FROM video_records)
"""

STREAM_CHANNEL_BATCHES = f"""
SELECT channel, n // 25 AS batch_id, min(seq) AS first_seq, max(seq) AS last_seq, {TOTALS}
FROM (SELECT *, row_number() OVER (PARTITION BY channel ORDER BY seq) - 1 AS n FROM video_records)
GROUP BY 1, 2 HAVING count(*) = 25
"""

STREAM_SLIDING_TOTALS = f"""
WITH {RECORDS_CTE}
SELECT time_bucket(INTERVAL 5 MINUTE, ingest_ts) - to_minutes(back) AS window_start,
       window_start + INTERVAL 1 HOUR AS window_end, count(*) AS records, {TOTALS}
FROM (SELECT *, unnest(range(0, 60, 5)) AS back FROM records)
GROUP BY 1
"""

STREAM_SPLIT_LATE_RECORDS = f"""
WITH {RECORDS_CTE},
judged AS (
    SELECT *, (ingest_ts >= max(ingest_ts) OVER (ORDER BY seq) - INTERVAL 600 SECOND)::INT AS on_time
    FROM records
)
SELECT date_trunc('hour', ingest_ts) AS hour_start, sum(on_time)::BIGINT AS on_time_records,
       sum(1 - on_time)::BIGINT AS late_records, sum(views * on_time)::BIGINT AS total_views,
       sum(likes * on_time)::BIGINT AS total_likes, sum(comments * on_time)::BIGINT AS total_comments
FROM judged GROUP BY 1
"""
