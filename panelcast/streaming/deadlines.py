"""Evaluate the cost of candidate settlement deadlines against stored feeds.

A short deadline drops late messages, while a long one delays every result and keeps more periods open. All candidates
are evaluated together, because each only compares a message's *age*, the time since its period opened, with a
constant.
"""

from collections.abc import Iterable, Mapping
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    lit,
    max_by,
    posexplode,
    struct,
    unix_micros,
)

from panelcast.columns import KEYS, PERIOD
from panelcast.operators.lookup import Lookup

CANDIDATE_HOURS = (6, 12, 24, 36, 48, 72, 120, 168)


def compute_deadline_costs(
    feeds: Mapping[str, DataFrame], deadline_hours: Iterable[float] = CANDIDATE_HOURS
) -> DataFrame:
    """Return late-data metrics for each ``open_hours``, feed and period in which that feed has a message.

    As in ``Settlement``, a period opens with its earliest message in any feed, a message sent exactly at the deadline
    is on time, redeliveries are deduplicated, and messages with a null key are ignored.

    =====================  ================================================================================
    ``n_messages``         messages in the feed for the period, of which ``n_late`` miss the deadline
    ``n_keys``             distinct entities in those messages
    ``n_missed_keys``      entities with no on-time message
    ``n_stale_keys``       entities that would be settled on a message superseded by a late one
    ``n_open_periods``     periods open just before this one closes, including itself
    =====================  ================================================================================
    """
    deadline_micros = {
        float(hours): timedelta(hours=hours) // timedelta(microseconds=1)
        for hours in deadline_hours
    }
    if not deadline_micros or min(deadline_micros) < 0:
        raise ValueError(
            "there must be at least one deadline, and none may be negative"
        )
    sent_micros = unix_micros("sent_at").alias("sent")
    tagged_feeds = (
        df.select(lit(name).alias("feed"), *KEYS, "message_id", sent_micros)
        for name, df in feeds.items()
    )
    messages = reduce(DataFrame.union, tagged_feeds).dropna(subset=KEYS)

    calendar = messages.groupBy(PERIOD).agg(F.min("sent").alias("opened"))
    n_open = (
        count("*").over(Window.orderBy("opened").rangeBetween(0, limit))
        for limit in deadline_micros.values()
    )
    calendar = Lookup.of(calendar.withColumn("n_open", array(*n_open)))

    enriched_messages = calendar.attach(
        messages.distinct(), [PERIOD], narrow=lambda table: table.drop("n_open")
    )
    age = col("sent") - col("opened")
    key_stats = enriched_messages.groupBy("feed", *KEYS).agg(
        count("*").alias("n_messages"),
        array(*(count_if(age > limit) for limit in deadline_micros.values())).alias(
            "n_late"
        ),
        F.min(age).alias("first_age"),
        max_by(age, "message_id").alias("winner_age"),
    )

    def build_cost_struct(index: int, open_hours: float) -> Column:
        is_missed, is_latest_late = (
            col(name) > deadline_micros[open_hours]
            for name in ("first_age", "winner_age")
        )
        return struct(
            lit(open_hours).alias("open_hours"),
            "feed",
            PERIOD,
            F.sum("n_messages").alias("n_messages"),
            F.sum(col("n_late")[index]).alias("n_late"),
            count("*").alias("n_keys"),
            count_if(is_missed).alias("n_missed_keys"),
            count_if(is_latest_late & ~is_missed).alias("n_stale_keys"),
        )

    period_costs = key_stats.groupBy("feed", PERIOD).agg(
        array(*(build_cost_struct(*item) for item in enumerate(deadline_micros))).alias(
            "costs"
        )
    )
    exploded_df = calendar.attach(period_costs, [PERIOD]).select(
        "n_open", posexplode("costs").alias("position", "cost")
    )
    return exploded_df.select(
        "cost.*", get("n_open", col("position")).alias("n_open_periods")
    )
