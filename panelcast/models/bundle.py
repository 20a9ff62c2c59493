"""Storage format for a forecaster: a directory of small tables, each row tagged with a bundle name.

=================  =========================================================================
``saved_terms``    coefficients by segment, stage and term; null if a model was not fitted
``saved_bins``     the quantile maps
``saved_fills``    the imputation lookup, if the forecaster has one
``saved_inputs``   the factor and regime columns; if absent, the forecaster's defaults apply
``fit_report``     each model's selected penalties and accuracy metrics
``coefficients``   each model's non-zero coefficients, in ascending order of magnitude
=================  =========================================================================

The last two tables are for inspection only and are not needed for scoring.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from panelcast.columns import SEGMENT
from panelcast.models.elastic_net import Fits
from panelcast.models.linear import INTERCEPT, LinearModels, get_nonzero_coefficients
from panelcast.operators.quantile_map import QuantileMap
from panelcast.sources import schemas
from panelcast.sources.files import Location
from panelcast.sources.tables import read_with_schema, table_path


@dataclass(frozen=True)
class BundleSpec:
    """Storage specification for a forecaster type: its bundle name, expected models and default inputs."""

    name: str
    stages_and_segments: Sequence[tuple[str, str]]
    factors: Sequence[str]
    regimes: Sequence[str]

    def tables(
        self, fits: Fits | None, quantile_map: QuantileMap, regimes: Sequence[str]
    ) -> dict[str, DataFrame]:
        """Build the tables that every trained forecaster saves, keyed by table name."""
        if fits is None:
            raise ValueError(
                "this forecaster was loaded, not trained, so it is saved already"
            )
        spark = fits.table.sparkSession
        terms_df = fits.terms().select(
            lit(self.name).alias("bundle"), SEGMENT, "stage", "term", "coef"
        )
        coefficients_df = (
            get_nonzero_coefficients(terms_df)
            .coalesce(1)
            .sortWithinPartitions("stage", SEGMENT, "ordinal")
        )
        unfitted_rows = [
            (self.name, segment, stage, INTERCEPT, None)
            for stage, segment in self.stages_and_segments
            if fits.models.coefficient(stage, INTERCEPT, segment) is None
        ]
        if unfitted_rows:
            terms_df = terms_df.unionByName(
                spark.createDataFrame(unfitted_rows, schemas.TERMS)
            )
        inputs_table = pa.table(
            {
                "bundle": [self.name],
                "factors": [quantile_map.factors],
                "regimes": [list(regimes)],
            }
        )
        return {
            "saved_terms": terms_df,
            "saved_bins": quantile_map.bins.withColumn("bundle", lit(self.name)),
            "saved_inputs": spark.createDataFrame(inputs_table),
            "fit_report": fits.report(),
            "coefficients": coefficients_df,
        }

    def read(
        self, spark: SparkSession, bundle_dir: str
    ) -> tuple[LinearModels, QuantileMap, Sequence[str]]:
        """Load the models, quantile map and regime columns from ``bundle_dir``."""

        def read_bundle_rows(table_name: str, schema: StructType) -> DataFrame:
            return read_with_schema(
                spark, table_path(bundle_dir, table_name), schema
            ).filter(col("bundle") == self.name)

        has_inputs = Location(spark, table_path(bundle_dir, "saved_inputs")).exists()
        inputs = (
            has_inputs and read_bundle_rows("saved_inputs", schemas.INPUTS).first()
        ) or self
        models = LinearModels.from_terms(
            read_bundle_rows("saved_terms", schemas.TERMS), self.stages_and_segments
        )
        return (
            models,
            QuantileMap(read_bundle_rows("saved_bins", schemas.BINS), inputs.factors),
            inputs.regimes,
        )
