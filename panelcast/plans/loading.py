"""Jobs that incrementally load a source panel into a store under ``output``, in ``loads`` batches of whole periods.

Periods already in the store are skipped, so a job can be rerun after an interruption or run against another source
that contains only newer periods.
"""

from pyspark.sql import DataFrame, SparkSession

from panelcast.columns import REGIME_PAIR
from panelcast.operators.entity_profile import profile_entities
from panelcast.operators.panel import get_factor_names
from panelcast.sources.tables import read_full_panel
from panelcast.stores.entities import EntityStore, estimate_bucket_count
from panelcast.stores.loads import split_into_loads
from panelcast.stores.lookups import LookupStore
from panelcast.workspace import resolve_output_path


def incremental_lookup_refresh(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    loads: int = 5,
    first_load: int = 1,
    window: int | None = None,
) -> DataFrame:
    """Incrementally update every factor's cut points and imputation medians, and return a snapshot per load.

    Each snapshot covers all loads to date, or only the latest ``window`` loads if ``window`` is set.
    """
    store = LookupStore(spark, resolve_output_path(spark, output), window=window)
    for load_number, load_df in split_into_loads(
        read_full_panel(spark, source, REGIME_PAIR), loads
    ):
        store.apply(load_df, first_load - 1 + load_number)
    return store.estimates()


def entity_history_store(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    loads: int = 2,
    buckets: int | None = None,
) -> DataFrame:
    """Write the panel bucketed by entity, and report each entity's coverage, total return and mean betas from the store.

    By default, a new store uses enough buckets that each one can be sorted in memory by a single task.
    """
    panel = read_full_panel(spark, source)
    store = EntityStore(
        spark,
        resolve_output_path(spark, output),
        buckets or estimate_bucket_count(panel),
    )
    # An empty panel yields no loads, but is still added to initialise the store's schema.
    for load_df in [load_df for _, load_df in split_into_loads(panel, loads)] or [
        panel
    ]:
        store.add(load_df)
    return profile_entities(store.read(), get_factor_names(panel))
