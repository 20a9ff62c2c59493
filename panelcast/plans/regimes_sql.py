"""DuckDB SQL reference queries for the jobs in ``regimes``."""

from panelcast.columns import REGIME_VALUES
from panelcast.plans.shared_sql import PANEL_CTES, label, pearson_sql

_SERIES = f"""{PANEL_CTES},
    labelled AS (
        SELECT timestamp, y, {label("technical_22")} AS a, {label("technical_34")} AS b FROM panel WHERE y IS NOT NULL),
    series AS (
        SELECT split_by, regime, timestamp, count(*) AS n_rows, avg(y) AS mean_return
        FROM (
            SELECT timestamp, y, unnest(['technical_22', 'technical_34', 'both']) AS split_by,
                unnest([a, b, a || ' & ' || b]) AS regime
            FROM labelled)
        GROUP BY ALL)"""

REGIME_EQUITY_CURVES = f"""
    WITH {_SERIES}
    SELECT *, sum(mean_return) OVER (PARTITION BY split_by, regime ORDER BY timestamp) AS cum_return FROM series"""

REGIME_CORRELATIONS = f"""
    WITH {_SERIES},
    regimes AS (SELECT DISTINCT split_by, regime FROM series),
    matrix AS (
        SELECT split_by, l.regime AS left_regime, r.regime AS right_regime
        FROM regimes l JOIN regimes r USING (split_by) WHERE l.regime < r.regime),
    meetings AS (
        SELECT split_by, l.regime AS left_regime, r.regime AS right_regime, l.mean_return AS a, r.mean_return AS b
        FROM series l JOIN series r USING (split_by, timestamp))
    SELECT split_by, left_regime, right_regime, count(a) AS n_periods,
        if(count(a) = (SELECT count(DISTINCT timestamp) FROM series), {pearson_sql("a", "b")}, NULL) AS correlation,
        {pearson_sql("a", "b")} AS pairwise_correlation
    FROM matrix LEFT JOIN meetings USING (split_by, left_regime, right_regime)
    GROUP BY split_by, left_regime, right_regime"""

_CELLS = [
    *(
        f"avg(y) FILTER (technical_{n} = {value}) AS t{n}_{name}"
        for n in (22, 34)
        for name, value in REGIME_VALUES.items()
    ),
    *(
        f"avg(y) FILTER (technical_22 = {t22_value} AND technical_34 = {t34_value}) AS pair_{t22_name}_{t34_name}"
        for t22_name, t22_value in REGIME_VALUES.items()
        for t34_name, t34_value in REGIME_VALUES.items()
    ),
]

REGIME_RETURN_MATRIX = f"WITH {PANEL_CTES} SELECT timestamp, {', '.join(_CELLS)} FROM panel GROUP BY timestamp"
