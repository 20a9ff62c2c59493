"""Check that the costs reported for a deadline match the result of running settlement with that deadline."""

import pytest
from pyspark.sql.functions import col, timestamp_seconds

from panelcast.streaming import jobs, jobs_sql
from panelcast.streaming.deadlines import compute_deadline_costs
from panelcast.streaming.settlement import FEEDS, OPEN_HOURS
from tests.awkward_tables import write_source
from tests.compare import assert_same_rows, run_sql
from tests.test_settlement import make_delayed_feeds


def make_feed(spark, messages):
    df = spark.createDataFrame(
        messages, "message_id bigint, hour int, timestamp bigint, id string"
    )
    return df.withColumn("sent_at", timestamp_seconds(3600 * col("hour")))


def test_counts_missed_and_stale_keys_around_deadline(spark):
    corrected = [(1, 1, 7, "a"), (2, 11, 7, "a")]
    out_of_order = [(4, 10, 7, "b"), (3, 12, 7, "b")]
    features = make_feed(
        spark,
        [
            *corrected,
            *out_of_order,
            *[(5, 11, 7, "c")] * 3,
            (6, 10, 8, "a"),
            (9, -50, 7, None),
        ],
    )
    costs = compute_deadline_costs(
        {"features": features, "returns": make_feed(spark, [(1, 0, 7, "a")])},
        [10, 0, 10],
    )
    assert sorted(costs.collect()) == [
        (0, "features", 7, 5, 5, 3, 3, 0, 1),
        (0, "features", 8, 1, 0, 1, 0, 0, 1),
        (0, "returns", 7, 1, 0, 1, 0, 0, 1),
        (10, "features", 7, 5, 3, 3, 1, 1, 2),
        (10, "features", 8, 1, 0, 1, 0, 0, 1),
        (10, "returns", 7, 1, 0, 1, 0, 0, 2),
    ]


def test_late_counts_match_settlement_for_delayed_feeds(spark, tmp_path, no_broadcast):
    source = write_source(tmp_path, make_delayed_feeds())
    costs = jobs.settlement_deadline_costs(spark, str(source))
    expected = run_sql(source, jobs_sql.SETTLEMENT_DEADLINE_COSTS)
    assert expected.n_stale_keys.any() and expected.n_open_periods.max() > 2
    assert_same_rows(costs, expected)

    settlement_counts = run_sql(source, jobs_sql.STREAM_SETTLEMENT_MONITOR)[
        ["timestamp", "n_late_features", "n_late_returns"]
    ]
    late_counts = (
        costs.filter(col("open_hours") == OPEN_HOURS)
        .groupBy("timestamp")
        .pivot("feed", list(FEEDS))
        .sum("n_late")
    )
    assert_same_rows(late_counts.toDF(*settlement_counts.columns), settlement_counts)


def test_handles_empty_feeds_and_rejects_invalid_deadlines(spark):
    feeds = {"returns": make_feed(spark, [])}
    assert compute_deadline_costs(feeds).collect() == []
    for hours in ([], [-1]):
        with pytest.raises(ValueError, match="deadline"):
            compute_deadline_costs(feeds, hours)
