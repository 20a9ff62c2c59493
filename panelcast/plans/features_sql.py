"""DuckDB SQL reference queries for the jobs in ``features``."""

from panelcast.columns import (
    ALL_FACTORS,
    BLENDED_MODEL_FACTORS,
    REGIME_MODEL_FACTORS,
    REGIME_PAIR,
)
from panelcast.plans.shared_sql import (
    REGIME_BY_SIGN,
    PANEL_CTES,
    cells,
    render_for_each,
    rank_sql,
    segment_sql,
    spread,
)

_KEPT = "timestamp, id, technical_22, technical_34"
_MEAN = "if(min({0}) {1} = max({0}) {1}, min({0}) {1}, avg({0}) {1})"
_SCALE = "CASE WHEN min({0}) {1} < max({0}) {1} AND stddev_samp({0}) {1} >= 1e-12 THEN stddev_samp({0}) {1} ELSE 1 END"
_PERIOD = "OVER (PARTITION BY timestamp, factor)"


def standardize_sql(value: str) -> str:
    """Return a SQL expression that standardises ``value`` per period and factor in the long-format ``cells`` output."""
    return (
        f"({value} - {_MEAN.format(value, _PERIOD)}) / {_SCALE.format(value, _PERIOD)}"
    )


_TRAIN_CELLS = (
    f"{PANEL_CTES}, train_cells AS ({cells('train', _KEPT, REGIME_MODEL_FACTORS)})"
)

_MEDIANS = f"""{_TRAIN_CELLS},
    medians AS (
        SELECT technical_22, technical_34, factor, count(v) AS n_values, median(v) AS median_value
        FROM train_cells
        WHERE technical_22 IS NOT NULL AND technical_34 IS NOT NULL AND factor NOT IN {REGIME_PAIR}
        GROUP BY ALL)"""

REGIME_MEDIANS = f"WITH {_MEDIANS} SELECT * FROM medians"

REGIME_IMPUTE = f"""
    WITH {_MEDIANS}
    SELECT timestamp, id, {spread("coalesce(v, median_value)", REGIME_MODEL_FACTORS)},
        count(median_value) FILTER (v IS NULL) AS n_filled
    FROM ({cells("panel", _KEPT, REGIME_MODEL_FACTORS)}) LEFT JOIN medians USING (technical_22, technical_34, factor)
    GROUP BY timestamp, id"""

_BUCKET_AND_SCORE = "max(bucket) FILTER (factor = '{0}') AS {0}_bucket, max(z) FILTER (factor = '{0}') AS {0}_z"

RANK_GAUSSIANIZE = f"""
    WITH {_TRAIN_CELLS}
    SELECT timestamp, id, {render_for_each(_BUCKET_AND_SCORE, REGIME_MODEL_FACTORS)}
    FROM ({rank_sql("train_cells")}) GROUP BY timestamp, id"""


def _bins_sql(table: str, partition_by: str) -> str:
    return f"""
        SELECT {partition_by}, bucket, count(*) AS n_values,
            if(row_number() OVER ascending = 1, '-inf'::DOUBLE, min(v)) AS lo,
            coalesce(lead(min(v)) OVER ascending, 'inf'::DOUBLE) AS hi, max(z) AS z
        FROM ({rank_sql(table, partition_by)}) WHERE v IS NOT NULL GROUP BY {partition_by}, bucket
        WINDOW ascending AS (PARTITION BY {partition_by} ORDER BY bucket)"""


SEGMENT_QUANTILE_MAPS = f"""
    WITH {PANEL_CTES}, segments AS ({segment_sql("train")}), long AS ({cells("segments", "segment", ALL_FACTORS)})
    {_bins_sql("long", "segment, factor")}"""

_PLACED = f"""{_TRAIN_CELLS},
    bins AS ({_bins_sql("train_cells", "factor")}),
    placed AS (
        SELECT c.*, bins.bucket, bins.z FROM ({cells("holdout", "timestamp, id", REGIME_MODEL_FACTORS)}) c
        LEFT JOIN bins ON c.factor = bins.factor AND c.v >= bins.lo AND c.v < bins.hi)"""

QUANTILE_MAP_APPLY = f"""
    WITH {_PLACED} SELECT timestamp, id, {spread("z", REGIME_MODEL_FACTORS)} FROM placed GROUP BY timestamp, id"""

QUANTILE_MAP_DRIFT = f"""
    WITH {_PLACED},
    counts AS (
        SELECT factor, bucket, n_values AS n_train, count(v) AS n_holdout
        FROM bins LEFT JOIN placed USING (factor, bucket) GROUP BY ALL)
    SELECT *, n_train / sum(n_train) OVER (PARTITION BY factor) AS train_share,
        n_holdout / nullif(sum(n_holdout) OVER (PARTITION BY factor), 0) AS holdout_share
    FROM counts"""

PERIOD_FACTOR_STATS = f"""
    WITH {PANEL_CTES}
    SELECT timestamp, factor AS column_name, count(v) AS n_values, coalesce(avg(v), 0) AS mean_value,
        {_SCALE.format("v", "")} AS scale_value
    FROM ({cells("panel", "timestamp", ["y", *REGIME_MODEL_FACTORS])}) GROUP BY timestamp, factor"""

PERIOD_STANDARDIZE = f"""
    WITH {PANEL_CTES}
    SELECT timestamp, id, {spread("x", REGIME_MODEL_FACTORS)}, y
    FROM (SELECT *, {standardize_sql("v")} AS x FROM ({cells("panel", "timestamp, id, y", REGIME_MODEL_FACTORS)}))
    GROUP BY timestamp, id, y"""

REGIME_DESIGN_MATRIX = f"""
    WITH {_MEDIANS},
    filled AS (
        SELECT timestamp, id, {REGIME_BY_SIGN} AS segment, factor, coalesce(v, median_value) AS v
        FROM train_cells LEFT JOIN medians USING (technical_22, technical_34, factor))
    SELECT timestamp, id, segment, {spread("x", REGIME_MODEL_FACTORS)},
        {spread("(x ^ 2 - 1) / sqrt(2)", REGIME_MODEL_FACTORS, "_sqr")}
    FROM (SELECT *, {standardize_sql("z")} AS x FROM ({rank_sql("filled")})) GROUP BY timestamp, id, segment"""

_SEGMENT_SCORES = f"""{PANEL_CTES},
    segments AS ({segment_sql("train")}),
    long AS ({cells("segments", "segment, timestamp, id, y", BLENDED_MODEL_FACTORS)}),
    scores AS (
        SELECT segment, timestamp, id, {spread("z", BLENDED_MODEL_FACTORS)}, y
        FROM ({rank_sql("long", "segment, factor")}) GROUP BY segment, timestamp, id, y)"""

SEGMENT_DESIGN_MATRIX = f"""
    WITH {_SEGMENT_SCORES}
    SELECT segment, timestamp, id, {render_for_each("coalesce({0}, 0) AS {0}", BLENDED_MODEL_FACTORS)}, y FROM scores"""

SEGMENT_MARKET_SERIES = f"""
    WITH {_SEGMENT_SCORES}
    SELECT segment, timestamp, count(*) AS n_rows, {render_for_each("coalesce(avg({0}), 0) AS {0}", BLENDED_MODEL_FACTORS)},
        coalesce(avg(y), 0) AS market
    FROM scores GROUP BY segment, timestamp"""
