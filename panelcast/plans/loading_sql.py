"""DuckDB SQL reference queries for the jobs in ``loading``."""

from panelcast.columns import ALL_FACTORS
from panelcast.plans.risk_sql import RETURN_PARTS
from panelcast.plans.shared_sql import PANEL_CTES, render_for_each

ENTITY_HISTORY_STORE = f"""
    WITH {PANEL_CTES}, {RETURN_PARTS},
    histories AS (
        SELECT pooled.*, timestamp - lag(timestamp) OVER (PARTITION BY id ORDER BY timestamp) AS gap,
            {render_for_each("({0} IS NULL)::INT", ALL_FACTORS, " + ")} AS n_missing
        FROM pooled JOIN panel USING (timestamp, id))
    SELECT id, count(*) AS n_rows, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp,
        sum(n_missing)::BIGINT AS n_missing_factors, max(gap) AS longest_gap, sum(y) AS total_return,
        count(beta) AS n_beta, avg(beta) AS mean_beta, avg(ols_beta) AS mean_ols_beta
    FROM histories GROUP BY id"""
