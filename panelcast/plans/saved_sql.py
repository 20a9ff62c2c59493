"""DuckDB reference queries for the jobs in ``saved``."""

from panelcast.columns import BLENDED_MODEL_FACTORS, REGIME_MODEL_FACTORS
from panelcast.plans.features_sql import standardize_sql
from panelcast.plans.shared_sql import (
    REGIME_BY_SIGN,
    PANEL_CTES,
    cells,
    render_for_each,
    r_score,
    segment_sql,
    winsorize_sql,
)


def _coef_sql(bundle: str, segment: str, stage: str, term: str) -> str:
    return f"""coalesce((SELECT coef FROM saved_terms t
        WHERE t.bundle = '{bundle}' AND t.segment = {segment} AND t.stage = '{stage}' AND t.term = {term}), 0)"""


def _model(
    bundle: str, segment: str, stage: str, value: str, squares: bool = False
) -> str:
    """Build the aggregate that computes a model's prediction from one row's unpivoted factors, aliased ``c``."""
    terms = f"{_coef_sql(bundle, segment, stage, 'c.factor')} * {value}"
    if squares:
        square_coef = _coef_sql(bundle, segment, stage, "c.factor || '_sqr'")
        terms += f" + {square_coef} * ({value} ^ 2 - 1) / sqrt(2)"
    intercept = _coef_sql(bundle, segment, stage, "'intercept'")
    return f"if(count({value}) = count(*), max({intercept}) + sum({terms}), NULL)"


def _bin_ranges_sql(bundle: str) -> str:
    return f"""(
        SELECT *, coalesce(lead(lo) OVER (PARTITION BY segment, factor ORDER BY lo), 'inf'::DOUBLE) AS hi
        FROM saved_bins WHERE bundle = '{bundle}')"""


# CTEs that apply each saved forecaster to ``panel``.
REGIME_FORECASTS = f"""
    filled AS (
        SELECT timestamp, id, {REGIME_BY_SIGN} AS segment, factor, coalesce(v, fill_value) AS v
        FROM ({cells("panel", "timestamp, id, technical_22, technical_34", REGIME_MODEL_FACTORS)})
        LEFT JOIN saved_fills USING (technical_22, technical_34, factor)),
    scores AS (
        SELECT c.*, z FROM filled c
        LEFT JOIN {_bin_ranges_sql("regime")} b ON b.segment = 'all' AND b.factor = c.factor AND v >= lo AND v < hi),
    inputs AS (
        SELECT *, coalesce(avg(z) OVER (PARTITION BY timestamp, factor), 0) AS m, {standardize_sql("z")} AS x FROM scores),
    components AS (
        SELECT timestamp, id,
            {_model("regime", "'all'", "market", "m")} AS market,
            {_model("regime", "'all'", "dispersion", "m")} AS dispersion,
            {_model("regime", "'all'", "alpha", "x")} AS rel_alpha,
            {_model("regime", "c.segment", "beta", "x", squares=True)} AS beta,
            {_model("regime", "c.segment", "volatility", "x", squares=True)} AS rel_vol
        FROM inputs c GROUP BY timestamp, id),
    forecasts AS (
        SELECT timestamp, id, raw AS raw_forecast, centered AS y_hat
        FROM ({winsorize_sql("components", "dispersion * rel_vol * rel_alpha", "timestamp")}))"""

BLENDED_FORECASTS = f"""
    segments AS ({segment_sql("panel")}),
    scores AS (
        SELECT c.*, z FROM ({cells("segments", "segment, timestamp, id", BLENDED_MODEL_FACTORS)}) c
        LEFT JOIN {_bin_ranges_sql("blended")} b ON b.segment = c.segment AND b.factor = c.factor AND v >= lo AND v < hi),
    inputs AS (
        SELECT *, coalesce(avg(z) OVER (PARTITION BY segment, timestamp, factor), 0) AS m, coalesce(z, 0) AS x
        FROM scores),
    components AS (
        SELECT segment, timestamp, id,
            {_model("blended", "c.segment", "market", "m")} AS market,
            {_model("blended", "c.segment", "dispersion", "m")} AS dispersion,
            {_model("blended", "c.segment", "alpha", "x")} AS rel_alpha,
            {_model("blended", "c.segment", "beta", "x")} AS beta,
            {_model("blended", "c.segment", "volatility", "x")} AS rel_vol
        FROM inputs c GROUP BY segment, timestamp, id),
    chains AS (SELECT *, dispersion * rel_vol * rel_alpha AS forecast FROM components),
    forecasts AS (
        SELECT *, pooled * {_coef_sql("blended", "'all'", "blend", "'pooled'")}
            + coalesce(grouped, 0) * {_coef_sql("blended", "'all'", "blend", "'grouped'")} AS y_hat
        FROM (
            SELECT timestamp, id, max(forecast) FILTER (segment = 'all') AS pooled,
                max(forecast) FILTER (segment <> 'all') AS grouped
            FROM chains GROUP BY timestamp, id))"""

REGIME_SAVED_COMPONENTS = (
    f"WITH {PANEL_CTES}, {REGIME_FORECASTS} SELECT * FROM components"
)

REGIME_SAVED_FORECAST = f"WITH {PANEL_CTES}, {REGIME_FORECASTS} SELECT * FROM forecasts"

BLENDED_SAVED_COMPONENTS = (
    f"WITH {PANEL_CTES}, {BLENDED_FORECASTS} SELECT * FROM components"
)

BLENDED_SAVED_FORECAST = (
    f"WITH {PANEL_CTES}, {BLENDED_FORECASTS} SELECT * FROM forecasts"
)

_FORMULAS = {
    "alpha_only": "a",
    "market_beta": "market * beta",
    "constant_beta": "c * beta",
    "alpha_market_beta": "a + market * beta",
    "alpha_constant_beta": "a + c * beta",
    "alpha_constant": "a + c",
}

_VARIANTS = f"""{PANEL_CTES}, {REGIME_FORECASTS},
    variants AS (
        SELECT timestamp, id, {render_for_each("{0[1]} AS {0[0]}", _FORMULAS.items())}
        FROM (
            SELECT *, dispersion * rel_vol * rel_alpha AS a, {_coef_sql("regime", "'all'", "market", "'intercept'")} AS c
            FROM components))"""

FORECAST_VARIANTS = f"WITH {_VARIANTS} SELECT * FROM variants"

FORECAST_VARIANT_SCORES = f"""
    WITH {_VARIANTS},
    scored AS (
        SELECT * FROM ({cells("variants JOIN panel USING (timestamp, id)", "y", _FORMULAS)})
        WHERE v IS NOT NULL AND y IS NOT NULL)
    SELECT factor AS variant, count(y) AS n_rows, {r_score("v")} AS r_score
    FROM (SELECT unnest({list(_FORMULAS)}) AS factor) LEFT JOIN scored USING (factor) GROUP BY factor"""

COEFFICIENT_REPORT = """
    SELECT bundle, segment, stage, t.term, t.coef,
        row_number() OVER (PARTITION BY bundle, segment, stage ORDER BY abs(t.coef), t.term)::INT AS ordinal,
        coalesce(i.coef, 0) AS intercept
    FROM saved_terms t LEFT JOIN (SELECT * FROM saved_terms WHERE term = 'intercept') i USING (bundle, segment, stage)
    WHERE t.term <> 'intercept' AND t.coef <> 0"""
