"""DuckDB SQL equivalents of the saved-model queries in :mod:`trendloom.plans.models`."""

from trendloom.plans.shared_sql import BATCHED_RECORDS_CTE, HASHED_CTE, RECORDS_CTE

_MODEL_CTE = """
model AS (
    SELECT (generate_subscripts(weights, 1) - 1)::INT AS slot, intercept,
           unnest(weights) AS weight, unnest(idf) AS idf, unnest(means) AS mean
    FROM (SELECT * FROM saved_models ORDER BY model_id DESC LIMIT 1)
)
"""

LINEAR_ATTRIBUTIONS = f"""
WITH {RECORDS_CTE}, {HASHED_CTE}, {_MODEL_CTE},
background AS (
    SELECT slot, any_value(idf) * count(seq) / (SELECT count(*) FROM hashed) AS level
    FROM model LEFT JOIN hashed USING (slot) GROUP BY slot
),
by_own_slot AS (
    SELECT own AS slot, any_value(intercept) + sum(weight * level) AS base_value,
           any_value(intercept) + sum(weight * if(slot = own, idf, 0)) AS margin,
           list(weight * (if(slot = own, idf, 0) - level) ORDER BY slot) AS phi
    FROM (SELECT *, unnest(range(100))::INT AS own FROM model JOIN background USING (slot))
    GROUP BY own
)
SELECT seq, pos, slot, base_value, margin, phi FROM hashed JOIN by_own_slot USING (slot)
"""

FEATURE_IMPORTANCE = f"""
WITH {RECORDS_CTE}, {HASHED_CTE}, {_MODEL_CTE},
contributions AS (
    SELECT slot, weight * (if(slot = own, idf, 0) - mean) AS phi
    FROM (SELECT slot AS own, unnest(range(100))::INT AS feature FROM hashed)
    JOIN model ON slot = feature
),
summary AS (
    SELECT slot, favg(phi) AS mean_phi, min(phi) AS min_phi, max(phi) AS max_phi,
           favg(abs(phi)) AS mean_abs_phi
    FROM contributions GROUP BY slot
)
SELECT slot, 'feature_' || slot AS feature,
       row_number() OVER (ORDER BY mean_abs_phi DESC, slot)::INT AS place, * EXCLUDE (slot)
FROM summary
"""

EXPLAIN_FIRST_OCCURRENCES = f"""
WITH {BATCHED_RECORDS_CTE}, {HASHED_CTE}, {_MODEL_CTE},
firsts AS (
    SELECT batch_id, seq, slot AS own FROM hashed
    QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY seq, pos) = 1
),
contributions AS (
    SELECT batch_id, slot, seq, if(slot = own, idf, 0) AS feature_value,
           weight * (feature_value - mean) AS phi
    FROM (SELECT *, unnest(range(100))::INT AS slot FROM firsts) JOIN model USING (slot)
)
SELECT batch_id, slot, seq, (row_number() OVER steps)::INT AS step_no, feature_value, phi,
       (SELECT any_value(intercept) + sum(weight * mean) FROM model) + sum(phi) OVER steps
           AS running_value
FROM contributions WINDOW steps AS (PARTITION BY batch_id ORDER BY abs(phi) DESC, slot)
"""

STREAM_SCORE_VIDEOS = f"""
WITH {RECORDS_CTE}, {HASHED_CTE}, {_MODEL_CTE}
SELECT seq, video_id, hashtag, slot, intercept + weight * idf AS margin,
       1 / (1 + exp(-margin)) AS probability
FROM hashed JOIN model USING (slot)
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY margin DESC, pos) = 1
"""
