"""Factor modelling and return forecasting on panel data with Spark.

This module exports the API needed to train and evaluate a forecaster. End-to-end jobs are in ``panelcast.plans``
and ``panelcast.streaming``, and their building blocks are in ``panelcast.operators``.
"""

from panelcast.models.backtest import ConstantModel, evaluate_holdout
from panelcast.models.blended import BlendedForecaster, BlendedModel
from panelcast.models.regime import RegimeForecaster, RegimeModel
from panelcast.models.search import ElasticNet
from panelcast.operators.sampling import sample_panel
from panelcast.operators.split import time_split
from panelcast.sources.tables import load_panel

__version__ = "0.1.0"

__all__ = [
    "BlendedForecaster",
    "BlendedModel",
    "ConstantModel",
    "ElasticNet",
    "RegimeForecaster",
    "RegimeModel",
    "evaluate_holdout",
    "load_panel",
    "sample_panel",
    "time_split",
]
