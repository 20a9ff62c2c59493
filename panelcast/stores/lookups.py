"""Percentile cut points and imputation medians, updated incrementally from persisted quantile sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from panelcast.columns import POOLED, REGIME_PAIR
from panelcast.functions.regimes import regime_label
from panelcast.models.regime import Normalizer
from panelcast.operators import sketches
from panelcast.operators.impute import GroupImputer
from panelcast.operators.panel import get_factor_names
from panelcast.operators.quantile_map import QuantileMap
from panelcast.sources import model_store
from panelcast.sources.manifest import Manifest
from panelcast.sources.sinks import read_folders, overwrite_partitions, write_table
from panelcast.sources.tables import table_path
from panelcast.stores.loads import filter_new_periods

CUT_RANK_ERROR = 0.001
MEDIAN_RANK_ERROR = 0.005

_ESTIMATES_SCHEMA = "load_number int, population string, factor string, bucket int, n_values bigint, estimate double"


class LookupStore:
    """Quantile sketches of every factor, stored under ``base_dir``, both pooled and per combination of ``regimes``.

    Sketches are double-buffered in ``sketches-0`` and ``sketches-1``. ``estimates`` records the estimates after each
    load, and the ``published`` model store holds the current ``saved_bins`` and ``saved_fills`` for scoring.

    If ``window`` is set, the lookups cover only that many recent loads, so they track factor drift. Sketches do not
    support deletion, so each load in the window is then stored separately, overwriting the load that it evicts.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        regimes: Sequence[str] = REGIME_PAIR,
        window: int | None = None,
    ):
        if window is not None and window < 1:
            raise ValueError("a window must hold at least one load")
        self._spark = spark
        self._folder = base_dir
        self._regimes = list(regimes)
        self._window = window
        self._manifest = Manifest(spark, f"{base_dir}/loads")

    def apply(self, load_df: DataFrame, load_number: int | None = None) -> None:
        """Add complete periods in ``load_panel`` format as load ``load_number``, which defaults to the next number.

        Already loaded periods are skipped, and a load with no new periods is a no-op. A load may introduce
        new factors.
        """
        initial_state = {
            "regimes": self._regimes,
            "window": self._window,
            "numbers": [],
            "periods": {},
        }
        state = self._manifest.read() or initial_state
        if state["regimes"] != self._regimes:
            raise ValueError(
                f"{self._folder} holds medians by {', '.join(state['regimes'])}"
            )
        if state.get("window") != self._window:
            raise ValueError(
                f"{self._folder} was started with the window {state.get('window')}"
            )
        new_df, period_counts = filter_new_periods(load_df, state["periods"])
        if not period_counts:
            return
        previous_loads = state["numbers"]
        next_number = max(state["numbers"], default=0) + 1
        if (
            load_number := next_number if load_number is None else load_number
        ) < next_number:
            raise ValueError(
                f"the load has new periods, so its number must be at least {next_number}"
            )

        self._publish(
            self._merge(self._sketch(new_df), len(previous_loads) + 1), load_number
        )
        self._manifest.commit(
            state
            | {
                "numbers": [*previous_loads, load_number],
                "periods": state["periods"] | period_counts,
            }
        )

    def estimates(self) -> DataFrame:
        """Return the estimates published after each load, based on all rows in the window as of that load.

        Population 'all' holds each factor's cut points in buckets 1 to 99. Each regime combination holds
        the medians of the non-regime factors in bucket 0.
        """
        path = table_path(self._folder, "estimates")
        partition_dirs = [
            f"{path}/load_number={number}"
            for number in self._manifest.read().get("numbers", ())
        ]
        return read_folders(
            self._spark, path, StructType.fromDDL(_ESTIMATES_SCHEMA), partition_dirs
        )

    def normalizer(self, factors: Sequence[str]) -> Normalizer:
        """Build a normalizer that imputes and rank-normalises ``factors`` using the current medians and cut points."""
        version_path = model_store.get_current_version_path(
            self._spark, f"{self._folder}/published"
        )
        fills, bins = (
            self._spark.read.parquet(table_path(version_path, name)).filter(
                col("factor").isin(*factors)
            )
            for name in ("saved_fills", "saved_bins")
        )
        return Normalizer(
            GroupImputer(fills, self._regimes, factors),
            QuantileMap(bins, factors),
            self._regimes,
        )

    def _sketch(self, df: DataFrame) -> DataFrame:
        """Build per-regime and pooled sketches.

        Pooled sketches have null regime columns. Rows with a null regime only contribute to the pooled sketches.
        """
        factors = get_factor_names(df)
        non_regime_factors = [
            factor for factor in factors if factor not in self._regimes
        ]
        by_regime = sketches.sketch_factors(
            df.dropna(subset=self._regimes),
            non_regime_factors,
            self._regimes,
            MEDIAN_RANK_ERROR,
        )
        return by_regime.unionByName(
            sketches.sketch_factors(df, factors, (), CUT_RANK_ERROR), True
        )

    def _merge(self, partial_sketches: DataFrame, load_count: int) -> DataFrame:
        """Merge new sketches with those of the retained loads and write the result.

        Safe to retry: no table that a retry of this load would read is modified.
        """
        n_tables = self._window or 2
        current_table, *previous_tables = (
            f"sketches-{(load_count - offset) % n_tables}"
            for offset in range(min(load_count, n_tables))
        )
        if self._window:
            partial_sketches = write_table(
                sketches.merge_sketches(partial_sketches, self._regimes),
                self._folder,
                current_table,
            )
        if previous_tables:
            paths = (table_path(self._folder, table) for table in previous_tables)
            partial_sketches = partial_sketches.unionByName(
                self._spark.read.schema(partial_sketches.schema).parquet(*paths)
            )
        merged_sketches = sketches.merge_sketches(partial_sketches, self._regimes)
        return write_table(
            merged_sketches,
            self._folder,
            "window_sketches" if self._window else current_table,
        )

    def _publish(self, merged_sketches: DataFrame, load_number: int) -> None:
        is_pooled = col(self._regimes[0]).isNull()
        cut_points = sketches.estimate_cut_points(merged_sketches.filter(is_pooled))
        medians = sketches.estimate_medians(
            merged_sketches.filter(~is_pooled)
        ).withColumn("bucket", lit(0))
        population = when(is_pooled, POOLED).otherwise(regime_label(*self._regimes))
        estimates = cut_points.unionByName(medians).withColumns(
            {"load_number": lit(load_number), "population": population}
        )
        overwrite_partitions(
            estimates.drop(*self._regimes),
            table_path(self._folder, "estimates"),
            ["load_number"],
        )
        tables = {
            "saved_bins": sketches.bins_from_cut_points(cut_points),
            "saved_fills": medians.select(
                "factor", *self._regimes, col("estimate").alias("fill_value")
            ),
        }
        model_store.publish(
            self._spark, f"{self._folder}/published", tables, model_store.LIVE_VERSIONS
        )
