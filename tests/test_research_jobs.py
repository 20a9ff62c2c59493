"""Check walk-forward testing, purged cross-validation and wide feature selection against reference implementations."""

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from panelcast.models.moments import RegressionProblem
from panelcast.models.purging import PurgedTuning, with_overlapping_folds
from tests import brute_force
from tests.awkward_tables import write_source
from tests.brute_force import (
    KEYS,
    ReferenceElasticNet,
    coordinate_descent,
    halves,
    r_score,
)
from tests.compare import assert_same_rows, to_pandas

DEFAULT_TABLES = ["awkward"]


def write_panel_source(directory, panel: pd.DataFrame) -> str:
    return str(
        write_source(
            directory,
            {"factor_panel": pa.Table.from_pandas(panel, preserve_index=False)},
        )
    )


def train_holdout_normal_scores(source, factors) -> tuple[pd.DataFrame, pd.DataFrame]:
    train, holdout = (split_pdf[list(factors)] for split_pdf in halves(source))
    return brute_force.normal_scores(train).fillna(
        0
    ), brute_force.out_of_sample_normal_scores(train, holdout).fillna(0)


def fit_coefficients(
    x: pd.DataFrame, y: pd.Series, l1_ratio: float, penalty: float
) -> np.ndarray:
    return np.append(
        *coordinate_descent(
            x.to_numpy(), y.to_numpy(), np.array([penalty]), np.array([l1_ratio])
        )
    )


def window_frame_members(pdf: pd.DataFrame, horizon: int) -> pd.Series:
    """Return the set of row indices in each row's forward window frame."""
    entity_indexes = (
        history.index for _, history in pdf.sort_values("timestamp").groupby("id")
    )
    return pd.Series(
        {
            row: set(index[i : i + horizon])
            for index in entity_indexes
            for i, row in enumerate(index)
        }
    )


def reference_purged_cv(
    net: ReferenceElasticNet, frames: pd.Series, grid: pd.DataFrame
) -> pd.DataFrame:
    """Compute row counts and MSE per fold and grid point, purging rows whose window frames overlap the test fold's."""
    x, y, folds = (values[net.labelled] for values in (net.x, net.y, net.folds))

    def compute_mse(train_mask: pd.Series, test_mask: pd.Series) -> np.ndarray:
        intercepts, weights = coordinate_descent(
            x[train_mask].values,
            y[train_mask].values,
            grid.penalty.values,
            grid.l1_ratio.values,
        )
        return (
            (y[test_mask].values[:, None] - x[test_mask].values @ weights - intercepts)
            ** 2
        ).mean(axis=0)

    def evaluate_fold(fold: int) -> pd.DataFrame:
        test_mask = folds == fold
        train_mask = frames[y.index].map(
            set().union(*frames[y.index[test_mask]]).isdisjoint
        )
        counts = grid.assign(
            fold=fold,
            n_test=test_mask.sum(),
            n_purged=(~test_mask & ~train_mask).sum(),
            n_fit=train_mask.sum(),
        )
        return counts.assign(
            purged_mse=compute_mse(train_mask, test_mask),
            plain_mse=compute_mse(~test_mask, test_mask),
        )

    return pd.concat(map(evaluate_fold, folds.unique()))


def test_tuning_selects_grid_point_with_lowest_purged_mse(spark, source):
    reference = brute_force.regime(source)
    full_net = reference.nets["beta", "pos"]
    net = ReferenceElasticNet(
        full_net.x.iloc[:, :6], full_net.y + full_net.x.iloc[:, 0] / 20, full_net.folds
    )
    pdf = reference.rows[KEYS].join(net.x).assign(beta=net.y, fold=net.folds)
    problem = RegressionProblem(
        "beta",
        spark.createDataFrame(pa.Table.from_pandas(pdf)),
        list(net.x.columns),
        "beta",
    )
    report = PurgedTuning.run(problem).report.drop("segment")
    surface = reference_purged_cv(
        net, window_frame_members(reference.rows, 20), net.surface
    )
    best_index = surface.purged_mse.groupby(level=0).mean().idxmin()
    assert best_index != net.surface.cv_mse.idxmin()
    assert_same_rows(report, surface.loc[best_index, report.columns], rtol=1e-6)


def test_detects_overlapping_label_windows_in_interleaved_folds(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        [(t, i) for t in range(40) for i in range(6) if rng.random() < 0.7],
        columns=KEYS,
    )
    pdf = pdf.assign(
        fold=pdf.timestamp * 7 % 11, segment=rng.choice(["a", "b"], len(pdf)), x=1.0
    )
    pdf["beta"] = np.where(rng.random(len(pdf)) < 0.8, 1.0, np.nan)
    problem = RegressionProblem(
        "beta",
        spark.createDataFrame(pa.Table.from_pandas(pdf)),
        ["x"],
        "beta",
        by_segment=True,
    )

    frames = window_frame_members(pdf, 3)
    labelled = pdf.dropna()
    overlap_bitmasks = [
        sum(
            {
                1 << other.fold
                for other in segment_pdf.itertuples()
                if frames[row] & frames[other.Index]
            }
        )
        for row, segment in labelled.segment.items()
        for segment_pdf in [labelled[labelled.segment == segment]]
    ]
    assert_same_rows(
        to_pandas(with_overlapping_folds(problem, 3)),
        labelled.assign(touched=overlap_bitmasks),
    )


def test_skips_folds_with_no_training_rows_after_purging(spark):
    def run_tuning(n_periods: int) -> PurgedTuning:
        df = spark.range(n_periods).selectExpr(
            "id AS timestamp", "1 AS id", "id AS fold", "id AS x", "id * id AS y"
        )
        return PurgedTuning.run(RegressionProblem("beta", df, ["x"], "y"), horizon=2)

    report_columns = ("fold", "n_test", "n_purged", "n_fit", "purged_mse")
    assert sorted(run_tuning(3).report.select(*report_columns).collect()) == [
        (0, 1, 1, 1, 16),
        (1, 1, 2, 0, None),
        (2, 1, 1, 1, 16),
    ]
    assert [row[1:] for row in sorted(run_tuning(2).report.collect())] == [
        (fold, 1, 1, 0, *[None] * 4) for fold in (0, 1)
    ]


def expand_polynomial_features(z: pd.DataFrame) -> pd.DataFrame:
    interactions = {
        f"{a}*{b}": z[a].values * z[b].values
        for a, b in combinations(sorted(z.columns), 2)
    }
    squares = ((z**2 - 1) / np.sqrt(2)).add_suffix("_sqr")
    return pd.concat(
        [
            pd.Series(1.0, z.index, name="intercept"),
            z,
            squares,
            pd.DataFrame(interactions, z.index),
        ],
        axis=1,
    )
