"""DuckDB SQL reference queries for the fold assignment jobs in ``regression``."""

from panelcast.plans.shared_sql import PANEL_CTES

TIME_BLOCK_FOLDS = f"""
    WITH {PANEL_CTES}
    SELECT timestamp, id,
        floor((timestamp - min(timestamp) OVER ())
            / ceil((max(timestamp) OVER () - min(timestamp) OVER () + 1) / 5))::INT AS fold,
        y IS NOT NULL AS is_labelled
    FROM train"""

PERIOD_GROUP_FOLDS = f"""
    WITH RECURSIVE {PANEL_CTES},
    queue AS MATERIALIZED (
        SELECT timestamp, count(*) AS n_rows, row_number() OVER (ORDER BY count(*) DESC, timestamp) AS turn
        FROM train WHERE y IS NOT NULL GROUP BY timestamp),
    before(turn, loads) AS (
        SELECT 1::BIGINT, [0, 0, 0, 0, 0]::BIGINT[]
        UNION ALL
        SELECT turn + 1,
            list_transform(loads, lambda size, i: size + if(i = list_position(loads, list_min(loads)), n_rows, 0))
        FROM before JOIN queue USING (turn))
    SELECT timestamp, n_rows, list_position(loads, list_min(loads)) - 1 AS fold FROM queue JOIN before USING (turn)"""
