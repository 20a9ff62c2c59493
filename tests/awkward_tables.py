"""Small synthetic input tables covering the dirty data and edge cases that the jobs must handle."""

from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from panelcast.columns import (
    ALL_FACTORS,
    BLENDED_MODEL_FACTORS,
    REGIME_MODEL_FACTORS,
    REGIME_VALUES,
)

# Periods start below zero and have gaps. HOT_PERIOD holds a third of all rows to simulate data skew.
PERIODS = [period for period in range(-20, 130) if period % 13]
HOT_PERIOD = 100
ENTITIES = [-(2**62), *range(2**40, 2**40 + 13), 2**62]


def _inject_missing_values(rng, values: np.ndarray, fraction: float) -> pa.Array:
    """Replace roughly ``fraction`` of the values with null, NaN or infinity."""
    non_finite = rng.choice([np.nan, np.inf, -np.inf], len(values))
    is_non_finite, is_null = rng.random((2, len(values))) < fraction / 2
    return pa.array(np.where(is_non_finite, non_finite, values), mask=is_null)


def _factors(rng, periods: np.ndarray, entities: np.ndarray) -> dict[str, np.ndarray]:
    n = len(periods)
    factors = {
        name: rng.normal(size=n).round(index % 5 + 1)
        for index, name in enumerate(ALL_FACTORS)
    }
    base_regime = (entities % 3 - 1) / 2
    factors["technical_22"] = np.where(
        rng.random(n) < 0.05, rng.choice([-0.5, -0.25, -0.0, 0.25, 0.5], n), base_regime
    )
    factors["technical_34"] = rng.choice([-0.5, -0.0, 0.0, 0.5], n)
    factors["derived_0"] = np.full(n, 7.0)
    factors["derived_1"] *= np.where(rng.random(n) < 0.01, 1e7, 1)
    factors["fundamental_1"] = np.full(n, np.nan)
    factors["fundamental_2"][periods < 60] = np.nan
    factors["fundamental_8"][periods == 5] = np.nan
    factors["fundamental_18"][np.isin(periods, [6, HOT_PERIOD])] = 16777216.3
    factors["technical_30"] = np.maximum(factors["technical_30"], 0)
    return factors


def _make_panel(rng) -> pa.Table:
    keys = [
        (period, entity)
        for period in PERIODS
        for entity in ENTITIES
        if rng.random() < 0.95
    ]
    keys += [(HOT_PERIOD, entity) for entity in range(len(keys) // 2)] + [(131, 1)]
    periods, entities = rng.permutation(keys).T
    factors = _factors(rng, periods, entities)
    noise = rng.normal(size=len(keys)) * (1 + 0.3 * np.tanh(factors["technical_7"]))
    y = 0.01 * (
        np.sin(periods) * (1 + factors["technical_22"])
        + 0.5 * factors["technical_20"]
        + noise
    )
    y[np.isin(periods, [-19, 120])] = np.nan
    y[periods == 121] = 0.01
    columns = {
        name: _inject_missing_values(rng, values, 0.03)
        for name, values in factors.items()
    }
    return pa.table(
        {
            "id": entities,
            "timestamp": periods,
            **columns,
            "y": _inject_missing_values(rng, y, 0.004),
        }
    )


def _to_timestamps(seconds: np.ndarray) -> pa.Array:
    return pa.array(
        (1_700_000_000 + seconds.astype(np.int64)) * 10**6, pa.timestamp("us", "UTC")
    )


def _with_duplicates(rng, table: pa.Table) -> pa.Table:
    duplicate_indices = [
        *rng.integers(len(table), size=len(table) // 20),
        *[0] * (len(table) // 2),
    ]
    return table.take(rng.permutation([*range(len(table)), *duplicate_indices]))


def _make_feed(rng, returns: bool) -> pa.Table:
    n = 400
    periods = rng.integers(128, 136, n)
    entities = rng.integers(40, size=n)
    values = (
        {"y": rng.normal(0, 0.01, n)} if returns else _factors(rng, periods, entities)
    )
    if returns:
        values["y"][periods == 130] = np.nan
    keys = {
        name: pa.array(key, mask=rng.random(n) < 0.03)
        for name, key in (("id", entities), ("timestamp", periods))
    }
    header = {
        "message_id": rng.permutation(n),
        "sent_at": _to_timestamps(periods * 100 + rng.integers(300, size=n)),
    }
    return _with_duplicates(
        rng,
        pa.table(
            header
            | keys
            | {name: _inject_missing_values(rng, v, 0.02) for name, v in values.items()}
        ),
    )


def _make_submissions(rng, panel: pa.Table) -> pa.Table:
    actuals = (
        panel.select(["timestamp", "id", "y"])
        .to_pandas()
        .replace([np.inf, -np.inf], np.nan)
        .fillna(0)
    )
    submissions = []
    for model in (
        "pooled",
        "grouped",
        "Pooled",
        "pooled ",
        "flat",
        "exact",
        "modèle/β's " * 200,
    ):
        for period in (40, 98, HOT_PERIOD, 104, 105, 110, 120, 121, 125, 131, 500):
            for revision in range(
                1, rng.integers(1 if model not in ("pooled", "grouped") else 2, 4)
            ):
                df = actuals[actuals.timestamp == period].sample(
                    frac=1 if model == "exact" else 0.9, random_state=rng
                )
                df = pd.concat(
                    [df, pd.DataFrame({"timestamp": [period], "id": [-5], "y": [0.0]})]
                )
                y_hat = {"flat": 0.01, "exact": df.y}.get(
                    model, df.y / 2 + rng.standard_t(2, len(df)) / 300
                )
                submissions.append(
                    df.assign(
                        model=model,
                        revision=revision,
                        y_hat=y_hat,
                        sent=rng.integers(1000),
                    )
                )
    unmatched = {
        "timestamp": [-3],
        "id": [1],
        "model": ["too early"],
        "revision": [1],
        "y_hat": [0.0],
        "sent": [0],
    }
    df = pd.concat([*submissions, pd.DataFrame(unmatched)])
    keys = {name: pa.array(df[name]) for name in ("id", "timestamp", "model")}
    revision = pa.array(df.revision, pa.int32())
    y_hat = _inject_missing_values(rng, df.y_hat.to_numpy(), 0.01)
    table = pa.table(
        keys
        | {
            "revision": revision,
            "y_hat": y_hat,
            "sent_at": _to_timestamps(df.sent.to_numpy()),
        }
    )
    return _with_duplicates(rng, table)


def _make_weights(rng, n: int) -> pa.Array:
    return _inject_missing_values(rng, rng.pareto(0.7, n) // 1 - 1, 0.1)


def _make_saved_forecasters(rng) -> dict[str, pd.DataFrame]:
    """Build saved forecaster tables with deliberate edge cases.

    Some models, terms, bin mappings and fill values are missing, some terms are unknown, and some
    mappings have a finite lower bound.
    """
    terms, bins = [], []
    for bundle, factors in (
        ("regime", REGIME_MODEL_FACTORS),
        ("blended", BLENDED_MODEL_FACTORS),
    ):
        names = [
            "intercept",
            "unknown",
            "pooled",
            "grouped",
            *factors,
            *(f"{name}_sqr" for name in factors),
        ]
        for segment in ("all", *REGIME_VALUES):
            for stage in (
                "market",
                "beta",
                "dispersion",
                "volatility",
                "alpha",
                "blend",
            ):
                sampled_names = [
                    name for name in names if stage == "blend" or rng.random() < 0.8
                ]
                if (segment, stage) != ("zero", "volatility"):
                    terms += [
                        (
                            bundle,
                            segment,
                            stage,
                            name,
                            rng.normal(0, 0.2) // 0.05 * 0.05,
                        )
                        for name in sampled_names
                    ]
            for factor in factors[bundle == "blended" :]:
                lower_bounds = sorted(
                    {
                        -2.5 if factor == "technical_40" else -np.inf,
                        0.0,
                        *rng.normal(size=30).round(1),
                    }
                )
                bins += [
                    (bundle, segment, factor, lo, np.tanh(lo) * 2)
                    for lo in lower_bounds
                ]
    pairs = [(a, b) for a in REGIME_VALUES.values() for b in REGIME_VALUES.values()]
    fills = [
        (name, *pair, rng.normal())
        for name in REGIME_MODEL_FACTORS
        for pair in pairs
        if rng.random() < 0.9
    ]
    return {
        "saved_terms": pd.DataFrame(
            terms, columns=["bundle", "segment", "stage", "term", "coef"]
        ),
        "saved_bins": pd.DataFrame(
            bins, columns=["bundle", "segment", "factor", "lo", "z"]
        ),
        "saved_fills": pd.DataFrame(
            fills, columns=["factor", "technical_22", "technical_34", "fill_value"]
        ),
    }


def make_edge_case_tables(seed: int = 0) -> dict[str, pa.Table]:
    """Generate all input tables, keyed by table name."""
    rng = np.random.default_rng(seed)
    panel = _make_panel(rng)
    weighted_ids = [*ENTITIES[2:], *range(-5, 300)]
    return {
        "factor_panel": panel,
        "feature_feed": _make_feed(rng, returns=False),
        "return_feed": _make_feed(rng, returns=True),
        "submissions": _make_submissions(rng, panel),
        "entity_weights": pa.table(
            {"id": weighted_ids, "weight": _make_weights(rng, len(weighted_ids))}
        ),
    } | {
        name: pa.Table.from_pandas(table)
        for name, table in _make_saved_forecasters(rng).items()
    }


def write_source(source_dir: Path, tables: dict[str, pa.Table]) -> Path:
    """Write each table to ``source_dir`` as ``<name>.parquet``, the layout that the jobs expect."""
    source_dir.mkdir(parents=True, exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, source_dir / f"{name}.parquet")
    return source_dir
