"""DuckDB reference queries for the jobs in ``risk``."""

from panelcast.plans.shared_sql import PANEL_CTES, DEVIATION_TO_SIGMA_SQL, segment_sql

# CTEs that decompose the returns in ``panel`` into market, beta and alpha components.
RETURN_PARTS = f"""
    markets AS (
        SELECT segment, timestamp, id, y, coalesce(avg(y) OVER (PARTITION BY segment, timestamp), 0) AS market
        FROM ({segment_sql("panel")})),
    betas AS (
        SELECT *, row_number() OVER history > 1 AND count(y) OVER ahead = 20 AS usable,
            if(usable, sum(market * y) OVER ahead / nullif(sum(market ^ 2) OVER ahead, 0), NULL) AS beta,
            if(usable AND min(market) OVER ahead < max(market) OVER ahead,
                (20 * sum(market * y) OVER ahead - sum(market) OVER ahead * sum(y) OVER ahead)
                / (20 * sum(market ^ 2) OVER ahead - (sum(market) OVER ahead) ^ 2), NULL) AS ols_beta
        FROM markets
        WINDOW history AS (PARTITION BY segment, id ORDER BY timestamp),
            ahead AS (PARTITION BY segment, id ORDER BY timestamp ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)),
    parts AS (
        SELECT *, y - market * beta AS alpha,
            {DEVIATION_TO_SIGMA_SQL} * avg(abs(y - market * beta)) OVER (PARTITION BY segment, timestamp) AS dispersion,
            if(dispersion >= 1e-12, {DEVIATION_TO_SIGMA_SQL} * abs(alpha) / dispersion, NULL) AS rel_dev
        FROM betas),
    pooled AS (SELECT * FROM parts WHERE segment = 'all')"""
_PARTS = f"{PANEL_CTES}, {RETURN_PARTS}"

ENTITY_RUNNING_SUMS = f"""
    WITH {_PARTS}
    SELECT timestamp, id, market, sum(market) OVER so_far AS cum_market, sum(market ^ 2) OVER so_far AS cum_market_sq,
        if(y IS NULL, NULL, sum(y) OVER so_far) AS cum_y,
        if(y IS NULL, NULL, sum(market * y) OVER so_far) AS cum_product
    FROM pooled WINDOW so_far AS (PARTITION BY id ORDER BY timestamp)"""

ENTITY_SHIFTS = f"""
    WITH {PANEL_CTES}
    SELECT timestamp, id, y,
        lag(timestamp) OVER history AS previous_timestamp, lag(y) OVER history AS previous_y,
        lead(timestamp, 19) OVER history AS ahead_timestamp, lead(y, 19) OVER history AS ahead_y
    FROM panel WINDOW history AS (PARTITION BY id ORDER BY timestamp)"""

FORWARD_BETA = f"WITH {_PARTS} SELECT timestamp, id, market, beta FROM pooled"

FORWARD_OLS_BETA = f"WITH {_PARTS} SELECT timestamp, id, market, ols_beta FROM pooled"

PERIOD_DISPERSION = f"""
    WITH {_PARTS}
    SELECT timestamp, count(*) AS n_rows, max(market) AS market, count(alpha) AS n_alpha, max(dispersion) AS dispersion
    FROM pooled GROUP BY timestamp"""

RETURN_DECOMPOSITION = f"WITH {_PARTS} SELECT timestamp, id, y, market, beta, alpha, dispersion, rel_dev FROM pooled"

SEGMENT_RETURN_DECOMPOSITION = f"""
    WITH {_PARTS} SELECT segment, timestamp, id, market, beta, alpha, dispersion, rel_dev FROM parts"""
