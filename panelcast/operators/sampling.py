"""Downsample a panel for development by selecting whole periods and whole entity histories."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, xxhash64

from panelcast.columns import ENTITY, PERIOD
from panelcast.operators.lookup import Lookup
from panelcast.operators.order_statistics import VALUE, nth_smallest
from panelcast.workspace import temporary_tables


@dataclass(frozen=True)
class PanelSample:
    """The sampled rows, with counts of the keys and rows available or selected at each sampling stage."""

    rows: DataFrame
    n_picked_periods: int
    n_stage_rows: int
    n_stage_ids: int
    n_picked_ids: int


class _HashSampler:
    """Samples keys without replacement by applying a threshold to their hashes.

    The seeded 64-bit hash is collision-free on 64-bit keys. The sample can therefore be selected
    with a plain filter, without sorting, collecting or joining a list of keys.
    """

    def __init__(self, rows: DataFrame, key: str, seed: int):
        self._ticket = xxhash64(lit(seed), lit(key), key)
        counts = rows.groupBy(self._ticket.alias(VALUE)).count()
        self._tickets = Lookup.of(counts) if key == PERIOD else Lookup.stored(counts)
        self.n_keys, self.n_rows = self._tickets.frame.selectExpr(
            "count(*)", "coalesce(sum(count), 0)"
        ).first()

    def draw(self, n: int) -> Column:
        """Return a filter condition that selects the rows of exactly ``n`` keys."""
        if n in (0, self.n_keys):
            return lit(n > 0)
        return self._ticket <= nth_smallest(self._tickets, n)


@temporary_tables()
def sample_panel(panel: DataFrame, target_rows: float, seed: int) -> PanelSample:
    """Sample periods and then entities to get approximately ``target_rows`` rows.

    The first stage samples periods at the square root of the target fraction, and the second samples
    enough entities to reach the target. The result is deterministic for a seed, regardless of row order.
    """
    period_sampler = _HashSampler(panel, PERIOD, seed)
    n_periods = min(
        period_sampler.n_keys,
        round(
            math.sqrt(target_rows / max(period_sampler.n_rows, 1))
            * period_sampler.n_keys
        ),
    )
    period_sample = panel.filter(period_sampler.draw(n_periods))
    entity_sampler = _HashSampler(period_sample, ENTITY, seed)
    n_entities = min(
        entity_sampler.n_keys,
        round(target_rows / max(entity_sampler.n_rows, 1) * entity_sampler.n_keys),
    )
    return PanelSample(
        period_sample.filter(entity_sampler.draw(n_entities)),
        n_periods,
        entity_sampler.n_rows,
        entity_sampler.n_keys,
        n_entities,
    )
