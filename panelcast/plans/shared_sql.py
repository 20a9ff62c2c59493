"""DuckDB SQL fragments shared by the reference queries.

Reference queries define a job's expected output as directly as possible, using windows, sorts and joins
that would not scale. Tests compare the Spark jobs against them; the jobs themselves never run them.
"""

from collections.abc import Iterable

from panelcast.columns import ALL_FACTORS
from panelcast.functions.normal import NORMAL_SCORES


def render_for_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Render the template for each name, substituting it for ``{0}``, and join the results."""
    return separator.join(template.format(name) for name in names)


def clean_columns_sql(columns: Iterable[str]) -> str:
    """Build a select list that replaces non-finite values with null and normalizes -0.0 to 0."""
    return render_for_each(
        "CASE WHEN {0} = 0 THEN 0 WHEN isfinite({0}) THEN {0} END AS {0}", columns
    )


def cells(table: str, id_columns: str, value_columns: Iterable[str]) -> str:
    """Build a query that unpivots ``value_columns`` into ``factor`` and ``v``, preserving nulls."""
    pairs = render_for_each("{{factor: '{0}', v: {0}}}", value_columns)
    return f"SELECT {id_columns}, unnest([{pairs}], recursive := true) FROM {table}"


def spread(value: str, factors: Iterable[str], suffix: str = "") -> str:
    """Build aggregates that pivot the output of ``cells`` back to one column per factor."""
    return render_for_each(
        f"max({value}) FILTER (factor = '{{0}}') AS {{0}}{suffix}", factors
    )


def rank_sql(table: str, partition_by: str = "factor") -> str:
    """Build a query that adds the percentile ``bucket`` and normal score ``z`` to the output of ``cells``."""
    return f"""
        SELECT *, ('{list(NORMAL_SCORES)}'::DOUBLE[])[bucket + 1] AS z FROM (
            SELECT *, CASE WHEN v IS NOT NULL THEN floor(99 * (
                (rank() OVER (PARTITION BY {partition_by} ORDER BY v) + (count(*) OVER (PARTITION BY {partition_by}, v) - 1) / 2)
                / count(v) OVER (PARTITION BY {partition_by})))::INT END AS bucket
            FROM {table})"""


def r_score(forecast: str, over: str = "") -> str:
    """Build an aggregate or window expression for the R score of ``forecast`` against ``y``."""
    sse = f"sum((y - {forecast}) ^ 2) {over}"
    r2 = f"(1 - {sse} / (var_pop(y) {over} * count(y) {over}))"
    return f"""CASE WHEN min(y) {over} = max(y) {over} THEN ({sse} = 0)::DOUBLE
        WHEN count(y) {over} > 0 THEN greatest(-1, sign({r2}) * sqrt(abs({r2}))) END"""


def pearson_sql(left: str, right: str) -> str:
    """Build an aggregate for the Pearson correlation of two non-null columns; null if either is constant."""
    return f"CASE WHEN min({left}) < max({left}) AND min({right}) < max({right}) THEN corr({left}, {right}) END"


def winsorize_sql(table: str, value: str, partition_by: str) -> str:
    """Build a query that winsorizes ``value`` per group as ``clipped``, then demeans it as ``centered``."""
    window = f"OVER (PARTITION BY {partition_by})"
    return f"""
        WITH first_mean AS (SELECT *, {value} AS raw, avg({value}) {window} AS m1 FROM {table}),
        caps AS (SELECT *, median(raw) {window} + 3 * {DEVIATION_TO_SIGMA_SQL} * avg(abs(raw - m1)) {window} AS cap FROM first_mean),
        capped AS (SELECT *, CASE WHEN raw > cap THEN cap ELSE raw END AS c FROM caps),
        second_mean AS (SELECT *, avg(c) {window} AS m2 FROM capped),
        floors AS (SELECT *, median(c) {window} - 3 * {DEVIATION_TO_SIGMA_SQL} * avg(abs(c - m2)) {window} AS low FROM second_mean),
        clips AS (SELECT *, CASE WHEN c < low THEN low ELSE c END AS clipped FROM floors)
        SELECT *, clipped - avg(clipped) {window} AS centered FROM clips"""


def label(column: str) -> str:
    """Build an expression that formats a regime value as a string label."""
    return rf"coalesce(regexp_replace({column}::VARCHAR, '\.0$', ''), 'NA')"


def segment_sql(table: str) -> str:
    """Build a query that explodes each row into the pooled segment and any regime its value matches exactly."""
    return f"SELECT * FROM (SELECT unnest(['all', {REGIME_BY_VALUE}]) AS segment, * FROM {table}) WHERE segment IS NOT NULL"


DEVIATION_TO_SIGMA_SQL = "sqrt(pi() / 2)"
REGIME_BY_SIGN = "CASE sign(technical_22) WHEN -1 THEN 'neg' WHEN 0 THEN 'zero' WHEN 1 THEN 'pos' END"
REGIME_BY_VALUE = (
    "CASE technical_22 WHEN -0.5 THEN 'neg' WHEN 0 THEN 'zero' WHEN 0.5 THEN 'pos' END"
)

# CTEs for the cleaned panel and its train/holdout split.
PANEL_CTES = f"""
    panel AS (SELECT timestamp, id, {clean_columns_sql([*ALL_FACTORS, "y"])} FROM factor_panel),
    calendar AS (
        SELECT timestamp, row_number() OVER (ORDER BY timestamp) <= count(*) OVER () // 2 AS is_train
        FROM (SELECT DISTINCT timestamp FROM factor_panel)),
    train AS (SELECT panel.* FROM panel JOIN calendar USING (timestamp) WHERE is_train),
    holdout AS (SELECT panel.* FROM panel JOIN calendar USING (timestamp) WHERE NOT is_train)"""
