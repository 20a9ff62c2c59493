"""DuckDB SQL reference queries for the jobs in ``panel``."""

from panelcast.columns import ALL_FACTORS, REGIME_MODEL_FACTORS
from panelcast.plans.shared_sql import (
    REGIME_BY_SIGN,
    REGIME_BY_VALUE,
    PANEL_CTES,
    cells,
    render_for_each,
    pearson_sql,
    rank_sql,
)

_SPLIT = "(SELECT if(is_train, 'train', 'holdout') AS split, * FROM panel JOIN calendar USING (timestamp))"
_PROFILE = """count(*) AS n_rows, count(DISTINCT timestamp) AS n_periods, count(DISTINCT id) AS n_entities,
    min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp"""

PANEL_LOAD_SPLIT = f"""
    WITH {PANEL_CTES}
    SELECT split, {_PROFILE}, count(*) - count(y) AS n_missing_y,
        {len(ALL_FACTORS)} * count(*) - {render_for_each("count({0})", ALL_FACTORS, " - ")} AS n_missing_factors
    FROM {_SPLIT} GROUP BY split"""

HOLDOUT_TEMPLATES = (
    f"WITH {PANEL_CTES} SELECT timestamp, id, 0::DOUBLE AS y FROM holdout"
)

FACTOR_STACK = f"""
    WITH {PANEL_CTES}
    SELECT timestamp, id, factor, v AS factor_value, y
    FROM ({cells("panel", "timestamp, id, y", REGIME_MODEL_FACTORS)}) WHERE v IS NOT NULL"""

FACTOR_COVERAGE = f"""
    WITH {PANEL_CTES}
    SELECT split, factor, count(v) AS n_present, count(*) - count(v) AS n_missing,
        count(DISTINCT timestamp) FILTER (v IS NOT NULL) AS n_periods,
        count(DISTINCT id) FILTER (v IS NOT NULL) AS n_entities,
        min(timestamp) FILTER (v IS NOT NULL) AS first_timestamp,
        max(timestamp) FILTER (v IS NOT NULL) AS last_timestamp,
        min(v) AS min_value, max(v) AS max_value
    FROM ({cells(_SPLIT, "split, timestamp, id", ALL_FACTORS)}) GROUP BY split, factor"""

SEGMENT_PROFILE = f"""
    WITH {PANEL_CTES},
    assigned AS (
        SELECT 'sign' AS assigned_by, unnest(['all', coalesce({REGIME_BY_SIGN}, 'none')]) AS segment, timestamp, id FROM panel
        UNION ALL
        SELECT 'value', unnest(['all', coalesce({REGIME_BY_VALUE}, 'none')]), timestamp, id FROM panel)
    SELECT assigned_by, segment, {_PROFILE} FROM assigned GROUP BY assigned_by, segment"""

FACTOR_RETURN_CORRELATIONS = f"""
    WITH {PANEL_CTES},
    long AS ({cells("train", "y", ALL_FACTORS)}),
    pairs AS (SELECT * FROM ({rank_sql("long")}) WHERE v IS NOT NULL AND y IS NOT NULL)
    SELECT factor, count(v) AS n_pairs, {pearson_sql("v", "y")} AS raw_correlation, {pearson_sql("z", "y")} AS z_correlation
    FROM (SELECT unnest({list(ALL_FACTORS)}) AS factor) LEFT JOIN pairs USING (factor) GROUP BY factor"""
