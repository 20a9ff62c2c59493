"""Score forecasts using mergeable summary statistics.

A *summary* holds the sufficient statistics for the R score and the correlation of a group of rows:

==================  ===========================================================
``n_seen``          rows in the group
``n_rows``          scored rows, i.e. those with both a label and a forecast
``n_forecast``      scored rows whose forecast was provided, not zero-filled
``weight``          total weight of the scored rows; ``n_rows`` if unweighted
``y_mean, f_mean``  mean label and mean forecast
``y_ss, f_ss``      centred sums of squares; exactly 0 if constant
``cross``           centred sum of cross products
``sse``             sum of squared forecast errors
==================  ===========================================================

Rows are aggregated to summaries once. Overall, cumulative and zero-filled scores are derived from the
summaries alone. Centred sums keep them numerically stable when the mean is much larger than the spread.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, expr, first, inline

from panelcast.columns import FORECAST, PERIOD, TARGET
from panelcast.functions.scores import correlation, r_score
from panelcast.functions.text import quoted, string_literal
from panelcast.operators.lookup import Lookup

SUMMARY_FIELDS = (
    "n_seen",
    "n_rows",
    "n_forecast",
    "weight",
    "y_mean",
    "f_mean",
    "y_ss",
    "f_ss",
    "cross",
    "sse",
)
SUMMARY_SCHEMA = ", ".join(
    f"`{name}` {'bigint' if name.startswith('n_') else 'double'}"
    for name in SUMMARY_FIELDS
)


def _alias_expressions(expressions: dict[str, str]) -> list[Column]:
    return [
        expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]


def _select_label_forecast_pairs(
    df: DataFrame, keep_cols: Sequence[str | Column], label: str, forecast: str
) -> DataFrame:
    """Select the label as ``_y`` and the forecast as ``_f``, setting both to null if either is null."""
    y, f = quoted(label), quoted(forecast)
    return df.select(
        *keep_cols,
        *_alias_expressions(
            {"_y": f"nvl2({f}, {y}, null)", "_f": f"nvl2({y}, {f}, null)"}
        ),
    )


def summarize(
    df: DataFrame,
    group_cols: Sequence[str] = (),
    label: str = TARGET,
    forecast: str = FORECAST,
    null_as_zero: bool = False,
) -> DataFrame:
    """Compute one summary per group in a single aggregation. A group without scored rows has ``n_rows`` 0.

    With ``null_as_zero``, a null forecast on a labelled row is scored as 0.
    """
    agg_exprs = {
        "n_seen": "count(*)",
        "n_rows": "count(_y)",
        "n_forecast": "count(_y, _given)",
        "weight": "double(count(_y))",
        "y_mean": "if(min(_y) = max(_y), min(_y), avg(_y))",
        "f_mean": "if(min(_f) = max(_f), min(_f), avg(_f))",
        "y_ss": "if(min(_y) = max(_y), 0, var_pop(_y) * count(_y))",
        "f_ss": "if(min(_f) = max(_f), 0, var_pop(_f) * count(_y))",
        "cross": "covar_pop(_y, _f) * count(_y)",
        "sse": "sum((_y - _f) * (_y - _f))",
    }
    prepared_df = df.withColumn("_given", col(quoted(forecast)))
    if null_as_zero:
        prepared_df = prepared_df.fillna(0.0, [forecast])
    return (
        _select_label_forecast_pairs(
            prepared_df, [*group_cols, "_given"], label, forecast
        )
        .groupBy(*group_cols)
        .agg(*_alias_expressions(agg_exprs))
    )


def summarize_weighted(
    df: DataFrame,
    weight: str,
    group_cols: Sequence[str] = (),
    label: str = TARGET,
    forecast: str = FORECAST,
) -> DataFrame:
    """Like ``summarize``, with a positive weight on each row. The means are computed in a separate pass."""
    row_weight = expr(
        f"nvl2({quoted(label)} + {quoted(forecast)}, {quoted(weight)}, null) AS _w"
    )
    pairs = _select_label_forecast_pairs(df, [*group_cols, row_weight], label, forecast)
    mean_exprs = {
        "y_mean": "if(min(_y) = max(_y), min(_y), sum(_w * _y) / sum(_w))",
        "f_mean": "if(min(_f) = max(_f), min(_f), sum(_w * _f) / sum(_w))",
    }
    agg_exprs = {
        "n_seen": "count(*)",
        "n_rows": "count(_y)",
        "n_forecast": "count(_y)",
        "weight": "coalesce(sum(_w), 0)",
        "y_mean": "max(y_mean)",
        "f_mean": "max(f_mean)",
        "y_ss": "sum(_w * (_y - y_mean) * (_y - y_mean))",
        "f_ss": "sum(_w * (_f - f_mean) * (_f - f_mean))",
        "cross": "sum(_w * (_y - y_mean) * (_f - f_mean))",
        "sse": "sum(_w * (_y - _f) * (_y - _f))",
    }
    pairs_with_means = Lookup.of(
        pairs.groupBy(*group_cols).agg(*_alias_expressions(mean_exprs))
    ).attach(pairs, group_cols)
    return pairs_with_means.groupBy(*group_cols).agg(*_alias_expressions(agg_exprs))


# Summaries are merged by the law of total variance, with means shifted by those of the group's first summary.
_POOLED_SUMS = {
    name: f"sum({name})" for name in ("n_seen", "n_rows", "n_forecast", "weight", "sse")
} | {
    "_y1": "sum(weight * (y_mean - _y0))",
    "_f1": "sum(weight * (f_mean - _f0))",
    "_yy": "sum(y_ss + weight * (y_mean - _y0) * (y_mean - _y0))",
    "_ff": "sum(f_ss + weight * (f_mean - _f0) * (f_mean - _f0))",
    "_yf": "sum(`cross` + weight * (y_mean - _y0) * (f_mean - _f0))",
}
_POOLED_FIELDS = {name: name for name in SUMMARY_FIELDS} | {
    "y_mean": "_y0 + try_divide(_y1, weight)",
    "f_mean": "_f0 + try_divide(_f1, weight)",
    "y_ss": "_yy - _y1 * try_divide(_y1, weight)",
    "f_ss": "_ff - _f1 * try_divide(_f1, weight)",
    "cross": "_yf - _y1 * try_divide(_f1, weight)",
}


def _with_first_means(summaries: DataFrame, window: WindowSpec) -> DataFrame:
    return summaries.withColumns(
        {f"_{prefix}0": first(f"{prefix}_mean", True).over(window) for prefix in "yf"}
    )


def merge_summaries(
    summaries: DataFrame, group_cols: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Merge the summaries in each group into one. Keyword arguments add extra named aggregates."""
    grouped = _with_first_means(summaries, Window.partitionBy(*group_cols)).groupBy(
        *group_cols, "_y0", "_f0"
    )
    sums = grouped.agg(
        *_alias_expressions(_POOLED_SUMS),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )
    return sums.select(*group_cols, *extra_aggs, *_alias_expressions(_POOLED_FIELDS))


def merge_summaries_to_date(
    summaries: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Replace each period's summary with the cumulative summary through that period. Other columns are kept."""
    cumulative_window = (
        Window.partitionBy(*group_cols)
        .orderBy(PERIOD)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = {
        name: expr(sum_sql).over(cumulative_window)
        for name, sum_sql in _POOLED_SUMS.items()
    }
    other_cols = [name for name in summaries.columns if name not in SUMMARY_FIELDS]
    return (
        _with_first_means(summaries, cumulative_window)
        .withColumns(sums)
        .select(*other_cols, *_alias_expressions(_POOLED_FIELDS))
    )


def select_label_totals(
    summaries: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Select the label statistics, prefixed with ``all_`` so they can be joined for ``fill_missing_forecasts_with_zero``."""
    return summaries.select(
        *group_cols,
        *_alias_expressions(
            {f"all_{name}": name for name in ("n_rows", "weight", "y_mean", "y_ss")}
        ),
    )


def fill_missing_forecasts_with_zero(joined_df: DataFrame) -> DataFrame:
    """Extend summaries to every labelled row, treating each missing forecast as 0.

    Each input row holds the summary of the rows that have a forecast (null if there are none), joined with the
    ``select_label_totals`` output for all rows. The contribution of the missing rows is derived by subtraction,
    so they are never generated for each model.
    """
    coverage = "try_divide(weight, all_weight)"
    missing_sse = "all_y_ss + all_weight * all_y_mean * all_y_mean - y_ss - weight * y_mean * y_mean"
    is_complete = "n_rows = all_n_rows"
    field_exprs = {
        "n_forecast": "n_forecast",
        "n_seen": "all_n_rows",
        "n_rows": "all_n_rows",
        "weight": "all_weight",
        "y_mean": "all_y_mean",
        "f_mean": f"if({is_complete}, f_mean, f_mean * {coverage})",
        "y_ss": "all_y_ss",
        "f_ss": f"f_ss + if({is_complete}, 0, weight * f_mean * f_mean * (1 - {coverage}))",
        "cross": f"`cross` + if({is_complete}, 0, weight * f_mean * (y_mean - all_y_mean))",
        "sse": f"sse + if({is_complete}, 0, greatest({missing_sse}, 0))",
    }
    other_cols = [
        name
        for name in joined_df.columns
        if name.removeprefix("all_") not in SUMMARY_FIELDS
    ]
    return joined_df.fillna(0, list(SUMMARY_FIELDS)).select(
        *other_cols, *_alias_expressions(field_exprs)
    )


def with_scores(summaries: DataFrame) -> DataFrame:
    """Add each summary's ``r_score`` and ``correlation``."""
    return summaries.withColumns(
        {
            "r_score": r_score(col("sse"), col("y_ss")),
            "correlation": correlation(col("cross"), col("y_ss"), col("f_ss")),
        }
    )


def score(
    df: DataFrame,
    group_cols: Sequence[str] = (),
    label: str = TARGET,
    forecast: str = FORECAST,
    weight: str | None = None,
) -> DataFrame:
    """Compute ``n_rows``, ``r_score`` and ``correlation`` per group, over rows with both a label and a forecast."""
    if weight is None:
        summaries = summarize(df, group_cols, label, forecast)
    else:
        summaries = summarize_weighted(df, weight, group_cols, label, forecast)
    return with_scores(summaries).select(
        *group_cols, "n_rows", "r_score", "correlation"
    )


def compare_forecasts(
    df: DataFrame, forecast_cols: Sequence[str], label: str = TARGET
) -> DataFrame:
    """Score each forecast column on the rows where all of them are non-null. Returns one row per ``variant``."""
    # Mask the label instead of filtering, so that the forecasts are not computed twice.
    masked_df = df.withColumn(
        "_y",
        expr(f"nvl2({' + '.join(map(quoted, forecast_cols))}, {quoted(label)}, null)"),
    )
    sse_exprs = (
        f"struct({string_literal(f)}, sum((_y - {quoted(f)}) * (_y - {quoted(f)})))"
        for f in forecast_cols
    )
    agg_exprs = {
        "n_rows": "count(_y)",
        "y_ss": "if(min(_y) = max(_y), 0, var_pop(_y) * count(_y))",
        "errors": f"array({', '.join(sse_exprs)})",
    }
    variants = masked_df.agg(*_alias_expressions(agg_exprs)).select(
        "*", inline("errors").alias("variant", "sse")
    )
    return variants.select(
        "variant", "n_rows", r_score(col("sse"), col("y_ss")).alias("r_score")
    )
