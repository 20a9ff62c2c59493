"""Tests that periods are settled exactly once and on time, regardless of batching, restarts and failures."""

from datetime import timedelta

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StringType
from pytest import approx

from panelcast.sources import model_store
from panelcast.sources.manifest import Manifest
from panelcast.sources.schemas import feed_schema
from panelcast.streaming import jobs, jobs_sql, settlement
from panelcast.streaming.feeds import read_feed
from tests.awkward_tables import make_edge_case_tables, write_source
from tests.compare import assert_same_rows, run_sql

HOUR = 3600 * 10**6
TIME = pa.timestamp("us", "UTC")


class SettlementHarness:
    """Runs settlement on feeds of precomputed forecasts and returns, with periods that stay open for ten hours."""

    def __init__(self, spark, base_dir, **options):
        self._spark = spark
        self._options = options
        self.folder = base_dir
        self._n_files = 0

    def deliver(self, forecasts=(), returns=()) -> settlement.Settlement:
        """Write (message_id, hour, timestamp, id, value) messages to the feeds and process them with a new job."""
        streams = []
        for value_col, messages in (("y_hat", forecasts), ("y", returns)):
            fields = {
                "message_id": pa.int64(),
                "sent_at": TIME,
                "timestamp": pa.int64(),
                "id": pa.string(),
            }
            schema = pa.struct(fields | {value_col: pa.float64()})
            rows = pa.array(
                [
                    (message_id, int(hour * HOUR), *rest)
                    for message_id, hour, *rest in messages
                ],
                schema,
            )
            self._n_files += 1
            files = (
                {f"part-{self._n_files}": pa.Table.from_struct_array(rows)}
                if messages
                else {}
            )
            path = str(write_source(self.folder / value_col, files))
            streams.append(
                read_feed(
                    self._spark,
                    path,
                    feed_schema([value_col], StringType()),
                    timed=True,
                )
            )
        job = settlement.Settlement(
            *streams, str(self.folder), open_for=timedelta(hours=10), **self._options
        )
        job.writer().trigger(availableNow=True).start().awaitTermination()
        return job

    def files(self, table: str) -> set:
        return set(self.folder.glob(f"{table}.parquet/**/part-*.parquet"))

    def rows(self, table: str, *columns: str) -> list[tuple]:
        records = (
            pq.read_table(self.folder / f"{table}.parquet").to_pylist()
            if self.files(table)
            else []
        )
        return sorted(tuple(row[name] for name in columns) for row in records)


@pytest.fixture
def desk(spark, tmp_path):
    return SettlementHarness(spark, tmp_path)


def test_period_is_finalized_once_both_feeds_pass_its_close_time(desk):
    forecasts = [
        (1, 1, 7, "a", 5.0),
        (2, 2, 7, "a", 1.0),
        (3, 2, 7, "c", 9.0),
        (4, 30, 8, "a", 1.0),
    ]
    desk.deliver(
        forecasts, [(1, 0, 7, "a", 1.0), (2, 10, 7, "b", -1.0), (9, -50, 7, None, 0.0)]
    )
    assert desk.rows("period_scores") == []

    desk.deliver(
        [(5, 10.5, 7, "b", -1.0)], [(3, 10.001, 7, "a", 8.0), (2, 10, 7, "b", -1.0)]
    )
    assert desk.rows("aligned", "id", "y", "y_hat") == [
        ("a", 1, 1),
        ("b", -1, None),
        ("c", None, 9),
    ]
    assert desk.rows(
        "period_scores", "timestamp", "n_rows", "n_forecast", "r_score"
    ) == [(7, 2, 1, approx(0.5**0.5))]
    assert desk.rows("open_messages", "timestamp", "message_id") == [(8, 4)]

    settled_files = desk.files("aligned") | desk.files("period_scores")
    duplicates = [(3, 10.001, 7, "a", 8.0), (2, 10, 7, "b", -1.0)]
    job = desk.deliver(
        [(1, 1, 7, "a", 5.0)],
        [*duplicates, (4, 3, 7, "delayed", 2.0), *[(5, 11, 7, "a", 0.0)] * 2],
    )
    job.close_all()
    job.close_all()
    assert settled_files < desk.files("aligned") | desk.files("period_scores")
    expected_late = [
        ("feature_feed", 5),
        ("return_feed", 3),
        ("return_feed", 4),
        ("return_feed", 5),
    ]
    assert desk.rows("late_messages", "feed", "message_id") == expected_late
    assert desk.rows("open_messages") == []
    overall = (approx(0.5**0.5), approx(1))
    assert sorted(job.report().collect()) == [
        (7, 2, 1, 1, 3, *overall * 2),
        (8, 0, 0, 0, 0, None, None, *overall),
    ]


def test_state_stays_bounded_while_waiting_for_out_of_order_messages(spark, tmp_path):
    harness = SettlementHarness(spark, tmp_path, disorder=timedelta(hours=20))
    sizes = []
    for batch in range(4):
        messages = [
            (n, 24 * (n // 3), n // 3, str(n % 3), float(n))
            for n in range(15 * batch, 15 * batch + 15)
        ]
        job = harness.deliver(messages, messages)
        state = Manifest(spark, f"{tmp_path}/open_messages.parquet").read()
        sizes.append(
            (
                len(harness.rows("open_messages")),
                len(state["closes_at"]),
                len(harness.rows("period_scores")),
            )
        )
    assert sizes == [(12, 2, 3), (12, 2, 8), (12, 2, 13), (12, 2, 18)]
    assert {(row.r_score, row.overall_r_score) for row in job.report().collect()} == {
        (1, 1)
    }


@pytest.mark.parametrize(
    "step",
    [
        (settlement, "summarize"),
        (model_store, "publish"),
        (settlement, "write_empty_periods"),
    ],
    ids=["scoring", "publishing", "releasing"],
)
def test_retry_after_partial_failure_is_idempotent(desk, monkeypatch, step):
    def fail(*_, **__):
        raise OSError("storage is down")

    messages = [
        (1, 0, 1, "a", 1.0),
        (2, 0, 1, "b", 3.0),
        (3, 20, 1, "a", 7.0),
        (4, 20, 2, "a", 2.0),
    ]
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="storage is down"
    ):
        patch.setattr(*step, fail)
        desk.deliver(messages, messages)
    score_files = desk.files("period_scores")
    job = desk.deliver()
    assert [row[:6] for row in job.report().collect()] == [(1, 2, 2, 1, 1, 1)]
    assert score_files <= desk.files("period_scores")
    assert set(desk.rows("open_messages", "message_id")) == {(4,)}
    version_path = model_store.get_current_version_path(
        job.report().sparkSession, f"{desk.folder}/published"
    )
    assert pq.read_table(f"{version_path}/overall_scores.parquet")[
        "n_rows"
    ].to_pylist() == [2]


def make_delayed_feeds() -> dict[str, pa.Table]:
    """Return the edge-case tables with string ids and event times scaled so many messages miss their period's close."""
    tables = make_edge_case_tables()
    for name in settlement.FEEDS:
        sent_at = tables[name]["sent_at"].cast(pa.int64()).to_numpy()
        overrides = {
            "sent_at": pa.array((sent_at - 17 * 10**14) * 1200, TIME),
            "id": tables[name]["id"].cast(pa.string()),
        }
        tables[name] = pa.table(
            dict(zip(tables[name].column_names, tables[name].columns)) | overrides
        )
    return tables


def test_job_ignores_file_order_and_resumes_from_checkpoint(spark, tmp_path):
    tables = make_delayed_feeds()
    output = f"{tmp_path}/out"
    source = write_source(
        tmp_path / "in",
        {name: table for name, table in tables.items() if name.startswith("saved")},
    )
    for is_first_run in (True, False):
        for name, cutoff_hour in zip(settlement.FEEDS, (4450, 4400)):
            rows = tables[name].filter(
                (pc.field("sent_at") < pa.scalar(cutoff_hour * HOUR, TIME))
                == is_first_run
            )
            write_source(
                source / f"{name}.parquet",
                {f"part-{is_first_run}-{n}": rows[n::2] for n in range(2)},
            )
        report = jobs.stream_settlement_monitor(
            spark, str(source), output, files=1, more_to_come=is_first_run
        )
        assert (
            0 < report.count() < 8
            if is_first_run
            else report.where("n_late_returns > 0").count() == 8
        )
    assert_same_rows(report, run_sql(source, jobs_sql.STREAM_SETTLEMENT_MONITOR))


def test_market_return_is_added_to_every_forecast(spark, awkward, tmp_path):
    jobs.stream_settlement_monitor(spark, awkward, str(tmp_path), market_return=0.25)
    expected = (
        run_sql(awkward, jobs_sql.STREAM_REGIME_FORECAST)
        .sort_values(["timestamp", "id"])
        .y_hat
        + 0.25
    )
    aligned = spark.read.parquet(f"{tmp_path}/aligned.parquet").dropna(
        subset="feature_message_id"
    )
    np.testing.assert_allclose(
        aligned.orderBy("timestamp", "id").toPandas().y_hat, expected
    )


def test_overall_scores_accumulate_across_restarts(desk):
    desk.deliver(
        [(1, 0, 7, "1", 1.0), (2, 0, 7, "2", 2.0)],
        [(1, 0, 7, "1", 1.0), (2, 0, 7, "2", 2.0)],
    )
    returns = [(3, 1, 7, "4", 3.0), (4, 20, 8, "6", 6.0), (5, 21, 9, "1", None)]
    job = desk.deliver([(3, 1, 7, "4", 4.0), (4, 20, 8, "6", 6.0)], returns)
    assert job.report().select("timestamp", "overall_r_score").collect() == [
        (7, approx(0.5**0.5))
    ]
    job.close_all()
    assert desk.rows("period_scores", "timestamp", "r_score") == [
        (7, approx(0.5**0.5)),
        (8, 1),
        (9, None),
    ]
    assert job.report().first().overall_r_score == approx((13 / 14) ** 0.5)
