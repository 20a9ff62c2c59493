"""DuckDB SQL reference queries for the jobs in ``evaluation``."""

from panelcast.plans.shared_sql import (
    REGIME_BY_SIGN,
    PANEL_CTES,
    clean_columns_sql,
    pearson_sql,
    r_score,
    winsorize_sql,
)

# Shared CTEs: the latest revision of each submission, and the cross join of models and holdout returns.
COUNTED = f"""
    counted AS (
        SELECT DISTINCT model, timestamp, id, revision, {clean_columns_sql(["y_hat"])} FROM submissions
        QUALIFY revision = max(revision) OVER (PARTITION BY model, timestamp))"""

SCORED = f"""{PANEL_CTES}, {COUNTED},
    models AS (SELECT DISTINCT model FROM submissions),
    hand_ins AS (SELECT DISTINCT model, timestamp, revision FROM counted),
    scored AS (
        SELECT *, coalesce(y_hat, 0) AS f
        FROM (SELECT model, timestamp, id, y, technical_22 FROM models, holdout WHERE y IS NOT NULL)
        LEFT JOIN (SELECT * EXCLUDE (revision) FROM counted) USING (model, timestamp, id)),
    submitted AS (SELECT * FROM scored JOIN hand_ins USING (model, timestamp))"""

SUBMISSION_VALIDATION = f"""
    WITH {SCORED},
    due AS (SELECT model, timestamp, revision, id, 1 AS expected FROM hand_ins JOIN holdout USING (timestamp))
    SELECT model, timestamp, revision, count(expected) AS n_expected,
        count(expected) FILTER (y_hat IS NOT NULL) AS n_usable,
        count(expected) FILTER (given = 1 AND y_hat IS NULL) AS n_unusable,
        count(expected) FILTER (given IS NULL) AS n_absent,
        count(given) FILTER (expected IS NULL) AS n_unknown,
        n_unusable + n_absent + n_unknown = 0 AS is_valid
    FROM due FULL JOIN (SELECT *, 1 AS given FROM counted) USING (model, timestamp, revision, id)
    GROUP BY model, timestamp, revision"""

FORECAST_ALIGNMENT = f"""
    WITH {PANEL_CTES}, {COUNTED}
    SELECT timestamp, id, y, coalesce(p.y_hat, 0) AS pooled, coalesce(g.y_hat, 0) AS grouped,
        y + p.y_hat + g.y_hat IS NOT NULL AS is_complete
    FROM holdout
    LEFT JOIN (SELECT * FROM counted WHERE model = 'pooled') p USING (timestamp, id)
    LEFT JOIN (SELECT * FROM counted WHERE model = 'grouped') g USING (timestamp, id)"""

FORECAST_WINSORIZE_CENTER = f"""
    WITH {COUNTED}
    SELECT model, timestamp, id, clipped, centered FROM ({winsorize_sql("counted", "y_hat", "model, timestamp")})"""

PERIOD_REWARDS = f"""
    WITH {SCORED}
    SELECT model, timestamp, count(*) AS n_rows, {r_score("f")} AS r_score, {pearson_sql("y", "f")} AS correlation,
        max(to_date) AS running_r_score
    FROM (SELECT *, {r_score("f", "OVER (PARTITION BY model ORDER BY timestamp)")} AS to_date FROM submitted)
    GROUP BY model, timestamp"""

HOLDOUT_EVALUATION = f"""
    WITH {SCORED},
    periods AS (SELECT model, {r_score("f")} AS score FROM scored GROUP BY model, timestamp)
    SELECT model, count(y) AS n_rows, count(y_hat) AS n_forecast, {r_score("f")} AS r_score,
        {pearson_sql("y", "f")} AS correlation,
        (SELECT avg(score) FROM periods WHERE periods.model = models.model) AS mean_period_score
    FROM models LEFT JOIN scored USING (model) GROUP BY model"""

WEIGHTED_R_SCORE = f"""
    WITH {SCORED},
    weighted AS (
        SELECT *, sum(weight * y) OVER (PARTITION BY model) / sum(weight) OVER (PARTITION BY model) AS m
        FROM scored JOIN entity_weights USING (id) WHERE isfinite(weight) AND weight > 0),
    sums AS (
        SELECT model, count(y) AS n_rows, coalesce(sum(weight), 0) AS total_weight, min(y) = max(y) AS is_constant,
            sum(weight * (y - f) ^ 2) AS sse, 1 - sse / sum(weight * (y - m) ^ 2) AS r2
        FROM models LEFT JOIN weighted USING (model) GROUP BY model)
    SELECT model, n_rows, total_weight,
        CASE WHEN is_constant THEN (sse = 0)::DOUBLE WHEN n_rows > 0 THEN greatest(-1, sign(r2) * sqrt(abs(r2))) END
        AS r_score
    FROM sums"""

REGIME_SCORES = f"""
    WITH {SCORED}
    SELECT model, segment, count(*) AS n_rows, {r_score("f")} AS r_score, {pearson_sql("y", "f")} AS correlation
    FROM (SELECT *, unnest(['all', coalesce({REGIME_BY_SIGN}, 'none')]) AS segment FROM scored WHERE y_hat IS NOT NULL)
    GROUP BY model, segment"""
