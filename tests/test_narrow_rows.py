"""Check that jobs with many factors avoid wide rows (one column per factor) in joins, shuffles and materialized tables."""

import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrameWriter

from panelcast.models.blended import BlendedForecaster
from panelcast.models.regime import RegimeForecaster
from panelcast.models.search import ElasticNet
from panelcast.sources.tables import read_full_panel

FACTORS = ["factor_a", "factor_b", "factor_c"]
SETTINGS = {
    "horizon": 3,
    "n_folds": 2,
    "net": ElasticNet(l1_ratios=[0.5], n_penalties=5),
}


@pytest.fixture
def folder(tmp_path) -> str:
    rng = np.random.default_rng(0)
    pdf = pd.MultiIndex.from_product(
        [range(16), range(12)], names=["timestamp", "id"]
    ).to_frame(False)
    pdf[[*FACTORS, "y"]] = rng.normal(size=(len(pdf), 4))
    pdf.assign(sector=pdf.id % 2 - 0.5).to_parquet(tmp_path / "factor_panel.parquet")
    return str(tmp_path)


@pytest.fixture
def stored_columns(monkeypatch) -> set[str]:
    """Record the column names of every Parquet table Spark writes during the test."""
    column_names = set()
    original_write = DataFrameWriter.parquet

    def write_and_record(writer, path):
        original_write(writer, path)
        column_names.update(pd.read_parquet(path.removeprefix("file:")).columns)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record)
    return column_names


def filter_factor_columns(columns: set[str]) -> list[str]:
    assert "y" in columns
    return [name for name in columns if re.search("|".join(FACTORS), name)]


def test_regime_training_writes_no_factor_columns(spark, folder, stored_columns):
    RegimeForecaster(FACTORS, ["sector"], **SETTINGS).fit(
        read_full_panel(spark, folder)
    )
    assert filter_factor_columns(stored_columns) == []


def test_blended_training_writes_no_factor_columns_and_scoring_packs_factors_once(
    spark, folder, stored_columns, capsys
):
    panel = read_full_panel(spark, folder)
    BlendedForecaster(FACTORS, "sector", **SETTINGS).fit(panel).transform(
        panel
    ).explain()
    assert filter_factor_columns(stored_columns) == []
    # One ArrowEvalPython node packs the factors, and another computes all four predictions.
    udf_nodes = re.findall(r"ArrowEvalPython .*", capsys.readouterr().out)
    assert [node.rpartition("[")[2].count("pythonUDF") for node in udf_nodes] == [4, 1]
