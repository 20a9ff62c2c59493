"""DuckDB reference query for the baseline job in ``training``."""

from panelcast.plans.shared_sql import PANEL_CTES, r_score

CONSTANT_BASELINE_HOLDOUT = f"""
    WITH {PANEL_CTES}
    SELECT timestamp, count(*) AS n_rows, count(y) AS n_scored, {r_score("1e-2")} AS r_score,
        (SELECT {r_score("1e-2")} FROM holdout) AS overall_r_score, (SELECT count(*) FROM train) AS n_train_rows
    FROM holdout GROUP BY timestamp"""
