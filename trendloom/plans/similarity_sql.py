"""DuckDB SQL equivalents of the exact queries in :mod:`trendloom.plans.similarity`."""

from trendloom.plans.shared_sql import (
    BATCHED_RECORDS_CTE,
    HASHED_CTE,
    LATEST_RECORDS_CTE,
    OCCURRENCES_CTE,
    RECORDS_CTE,
)

_WEIGHTED_CTE = f"""
{BATCHED_RECORDS_CTE}, {HASHED_CTE},
weighted AS (
    SELECT batch_id, seq, pos, video_id, hashtag, slot,
           ln((count(*) OVER (PARTITION BY batch_id) + 1)
              / (count(*) OVER (PARTITION BY batch_id, slot) + 1)) AS tfidf
    FROM hashed
)
"""

_PAIRS_CTE = f"""
{_WEIGHTED_CTE},
pairs AS (
    SELECT batch_id, a.seq AS seq_a, a.pos AS pos_a, b.seq AS seq_b, b.pos AS pos_b,
           a.video_id AS video_a, b.video_id AS video_b,
           CASE WHEN a.slot = b.slot THEN 0 ELSE sqrt(a.tfidf ^ 2 + b.tfidf ^ 2) END AS distance
    FROM weighted AS a JOIN weighted AS b USING (batch_id)
    WHERE distance < 1
)
"""

BATCH_HASHTAG_TFIDF = f"WITH {_WEIGHTED_CTE} SELECT * EXCLUDE (video_id) FROM weighted"

BATCH_SIMILAR_PAIRS = f"WITH {_PAIRS_CTE} SELECT * FROM pairs"

BATCH_SIMILARITY_COMPONENTS = f"""
WITH RECURSIVE {_PAIRS_CTE},
links AS (SELECT DISTINCT batch_id, video_a, video_b FROM pairs),
reach AS (
    SELECT * FROM links
    UNION
    SELECT reach.batch_id, reach.video_a, links.video_b
    FROM reach JOIN links ON links.batch_id = reach.batch_id AND links.video_a = reach.video_b
)
SELECT batch_id, video_a AS video_id, min(video_b) AS component_id, count(*) AS component_size
FROM reach GROUP BY 1, 2
"""

BATCH_HASHTAG_CLUSTERS = f"""
WITH {BATCHED_RECORDS_CTE}, {OCCURRENCES_CTE}
SELECT batch_id, if(hashtag = 'none', 'none', video_id) || '_cluster' AS cluster_id,
       list(DISTINCT hashtag ORDER BY hashtag) AS hashtags_in_cluster
FROM occurrences GROUP BY 1, 2
"""

VIDEO_FEATURE_VECTORS = f"""
WITH {LATEST_RECORDS_CTE}, {HASHED_CTE},
weights AS (
    SELECT video_id, slot,
           count(*) * ln(((SELECT count(*) FROM records) + 1)
                         / (count(*) OVER (PARTITION BY slot) + 1)) AS weight
    FROM hashed GROUP BY video_id, slot
),
sparse AS (SELECT video_id, map(list(slot), list(weight)) AS vector FROM weights GROUP BY video_id)
SELECT video_id,
       [coalesce(vector[j::INT], 0) FOR j IN range(100)]
           || [views, likes, comments]::DOUBLE[] AS features
FROM records JOIN sparse USING (video_id)
"""

FEATURE_SLOT_TAGS = f"""
WITH {RECORDS_CTE}, {HASHED_CTE}
SELECT slot, sum(uses)::BIGINT AS occurrences, count(*) AS distinct_tags,
       list(token ORDER BY uses DESC, token)[1:3] AS top_tags, max(uses) / sum(uses) AS top_share
FROM (SELECT slot, token, count(*) AS uses FROM hashed GROUP BY ALL)
GROUP BY slot
"""
