"""Tests for streaming tables with late data, corrections, restarts and failures."""

import json

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pytest import approx

from panelcast.models.regime import RegimeModel
from panelcast.sources.files import Location
from panelcast.sources.model_store import get_current_version_path
from panelcast.sources.schemas import feed_schema
from panelcast.streaming import jobs, jobs_sql, live
from panelcast.streaming.feeds import read_feed
from tests.awkward_tables import make_edge_case_tables, write_source
from tests.compare import assert_same_rows, run_sql, to_pandas


class FileFeed:
    """A file-based streaming source to which tests append (message_id, timestamp, id, value) messages."""

    def __init__(self, spark, feed_dir, value):
        feed_dir.mkdir()
        self._spark = spark
        self._path = str(feed_dir)
        self._schema = feed_schema([value])
        self.stream = read_feed(spark, self._path, self._schema, files_per_batch=1)

    def send(self, *messages):
        df = self._spark.createDataFrame(
            [(*header, None, value) for *header, value in messages], self._schema
        )
        df.repartition(1).write.mode("append").parquet(self._path)


@pytest.fixture
def returns(spark, tmp_path):
    return FileFeed(spark, tmp_path / "returns", "y")


@pytest.fixture
def features(spark, tmp_path):
    return FileFeed(spark, tmp_path / "features", "x")


@pytest.fixture
def catch_up(spark, tmp_path):
    """Return a helper that starts a writer, processes all available data and reads selected columns of an output table."""

    def run(writer, table, *columns):
        writer.trigger(availableNow=True).start().awaitTermination()
        store_path = live.published_store_path(str(tmp_path))
        base_dir = (
            get_current_version_path(spark, store_path)
            if table in ("regime_curves", "overall_scores")
            else tmp_path
        )
        return sorted(
            map(
                tuple,
                spark.read.parquet(f"{base_dir}/{table}.parquet")
                .select(*columns)
                .collect(),
            )
        )

    return run


def test_keeps_highest_message_id_regardless_of_arrival_order(
    returns, catch_up, tmp_path
):
    def refresh_market_series():
        writer = live.maintain_market_series(returns.stream, str(tmp_path))
        return catch_up(
            writer, "market_series", "timestamp", "n_rows", "n_returns", "market"
        )

    returns.send(
        (5, 1, 1, 1.0),
        (6, 1, 2, 3.0),
        (7, 2, 1, 9.0),
        (8, None, 1, 99.0),
        (9, 1, None, 99.0),
    )
    assert refresh_market_series() == [(1, 2, 2, 2.0), (2, 1, 1, 9.0)]
    returns.send(
        (1, 1, 1, 50.0), (6, 1, 2, 3.0), (10, 1, 3, 8.0), (11, 2, 1, float("nan"))
    )
    assert refresh_market_series() == [(1, 3, 3, 4.0), (2, 1, 0, 0.0)]


@pytest.mark.parametrize(
    "step",
    [(Location, "rename"), (live, "write_by_period")],
    ids=["merging", "refreshing"],
)
def test_partially_failed_batch_is_applied_exactly_once(
    returns, catch_up, tmp_path, monkeypatch, step
):
    def fail(*_):
        raise OSError("storage is down")

    writer = live.maintain_market_series(returns.stream, str(tmp_path))
    returns.send((1, 1, 1, 1.0), (5, 1, 2, 3.0))
    assert catch_up(writer, "market_series", "n_rows", "market") == [(2, 2.0)]
    returns.send((2, 1, 1, 2.0), (3, 1, 2, 9.0), (4, 1, 3, 7.0))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="storage is down"
    ):
        patch.setattr(*step, fail)
        catch_up(writer, "market_series")
    assert catch_up(writer, "market_series", "n_rows", "market") == [(3, 4.0)]


def test_correction_rewrites_only_the_affected_state_partition(
    returns, catch_up, tmp_path
):
    def list_state_files() -> set:
        return set(tmp_path.glob("winners.parquet/*/*/*/*.parquet"))

    writer = live.maintain_market_series(returns.stream, str(tmp_path))
    returns.send(
        *(
            (message_id, message_id % 2, message_id % 80, 1.0)
            for message_id in range(800)
        )
    )
    catch_up(writer, "market_series")
    files_before = list_state_files()
    returns.send((1000, 0, 0, 41.0))
    assert catch_up(writer, "market_series", "timestamp", "n_rows", "market") == [
        (0, 40, approx(2)),
        (1, 40, 1),
    ]
    (rewritten_file,) = list_state_files() - files_before
    assert pq.read_metadata(rewritten_file).num_rows < 20


def test_nulling_the_only_return_in_a_period_deletes_its_labelled_row(
    features, returns, catch_up, tmp_path
):
    def refresh_labelled_rows():
        writer = live.maintain_labelled_rows(
            features.stream, returns.stream, ["x"], str(tmp_path)
        )
        return catch_up(writer, "labelled_rows", "timestamp", "x", "y")

    returns.send((1, 1, 1, 0.1), (2, 2, 1, 0.2), (3, 3, 1, 0.3))
    features.send((1, 1, 1, 7.0), (2, 2, 1, 8.0), (3, 4, 1, 9.0))
    assert refresh_labelled_rows() == [(1, 7.0, 0.1), (2, 8.0, 0.2)]
    returns.send((4, 1, 1, None))
    features.send((4, 2, 1, None))
    assert refresh_labelled_rows() == [(2, None, 0.2)]


def test_regime_correction_updates_later_cumulative_returns(
    features, returns, catch_up, tmp_path
):
    def refresh_regime_curves():
        writer = live.maintain_regime_curves(
            features.stream, returns.stream, "x", str(tmp_path)
        )
        return catch_up(writer, "regime_curves", "regime", "timestamp", "cum_return")

    features.send((1, 1, 1, 0.5), (2, 2, 1, 0.5))
    assert refresh_regime_curves() == []
    returns.send((1, 1, 1, 1.0), (2, 2, 1, 2.0))
    assert refresh_regime_curves() == [("0.5", 1, 1.0), ("0.5", 2, 3.0)]
    features.send((3, 1, 1, None))
    assert refresh_regime_curves() == [("0.5", 2, 2.0), ("NA", 1, 1.0)]


def test_forecasts_are_emitted_immediately_and_scored_when_returns_arrive(
    spark, awkward, returns, catch_up, tmp_path
):
    model = RegimeModel.load(spark, awkward)
    spark.read.parquet(f"{awkward}/feature_feed.parquet").write.parquet(
        f"{tmp_path}/arrived"
    )
    feature_stream = read_feed(spark, f"{tmp_path}/arrived", feed_schema(model.inputs))
    writer = live.maintain_forecast_rewards(
        feature_stream, returns.stream, model, str(tmp_path)
    )

    def assert_table_equals(name: str, expected: pd.DataFrame) -> None:
        assert_same_rows(
            pd.DataFrame(
                catch_up(writer, name, *expected.columns), columns=expected.columns
            ),
            expected,
        )

    assert_table_equals(
        "forecasts",
        run_sql(awkward, jobs_sql.STREAM_REGIME_FORECAST).drop(columns="message_id"),
    )
    spark.read.parquet(f"{awkward}/return_feed.parquet").write.mode("append").parquet(
        f"{tmp_path}/returns"
    )
    assert_table_equals("rewards", run_sql(awkward, jobs_sql.STREAM_FORECAST_REWARDS))


def list_processed_files(output_dir) -> list[str]:
    """Return every input file consumed by a micro-batch, according to the checkpoint's source log."""
    logs = output_dir.glob("checkpoint/sources/*/[0-9]*")
    return sorted(
        json.loads(line)["path"]
        for log in logs
        for line in log.read_text().splitlines()[1:]
    )


@pytest.mark.parametrize(
    ("job", "feeds"),
    [
        (jobs.stream_market_series, ["return_feed"]),
        (jobs.stream_regime_forecast, ["feature_feed"]),
        (jobs.stream_labelled_rows, ["feature_feed", "return_feed"]),
        (jobs.stream_overall_score, ["submissions"]),
    ],
)
def test_job_resumes_from_checkpoint_as_new_files_arrive(spark, tmp_path, job, feeds):
    tables = make_edge_case_tables()
    reference_sql = getattr(jobs_sql, job.__name__.upper())
    source = write_source(
        tmp_path / "in",
        {name: table for name, table in tables.items() if name not in feeds},
    )
    for part in range(5):
        for name in feeds:
            write_source(
                source / f"{name}.parquet", {f"part-{part}": tables[name][part::5]}
            )
        assert_same_rows(
            job(spark, str(source), f"{tmp_path}/out"), run_sql(source, reference_sql)
        )
    assert list_processed_files(tmp_path / "out") == sorted(
        path.as_uri() for path in source.glob("*/part-*")
    )


def test_micro_batches_respect_max_files_per_trigger(spark, awkward, tmp_path):
    feed = spark.read.parquet(f"{awkward}/return_feed.parquet")
    feed.repartition(5).write.parquet(f"{tmp_path}/in/return_feed.parquet")
    series = jobs.stream_market_series(spark, f"{tmp_path}/in", str(tmp_path), files=2)
    assert_same_rows(series, run_sql(awkward, jobs_sql.STREAM_MARKET_SERIES))
    assert len(list(tmp_path.glob("checkpoint/commits/[0-9]*"))) == 3


def test_single_file_feed_is_split_and_read_once_and_different_source_is_rejected(
    spark, awkward, tmp_path
):
    for source_path in (awkward, f"file://{awkward}/"):
        series = jobs.stream_market_series(spark, source_path, str(tmp_path))
        assert len(list(tmp_path.glob("checkpoint/commits/[0-9]*"))) == 3
    assert_same_rows(series, run_sql(awkward, jobs_sql.STREAM_MARKET_SERIES))
    with pytest.raises(ValueError, match="follows another return_feed"):
        jobs.stream_market_series(
            spark,
            str(write_source(tmp_path / "other", make_edge_case_tables())),
            str(tmp_path),
        )


def test_feeds_and_submissions_support_string_ids(spark, tmp_path):
    tables = make_edge_case_tables()
    for name in ("feature_feed", "return_feed", "submissions"):
        tables[name] = (
            tables[name]
            .drop_columns("id")
            .append_column("id", tables[name]["id"].cast("string"))
        )
    source = write_source(tmp_path, tables)
    for job in (
        jobs.stream_forecast_rewards,
        jobs.stream_labelled_rows,
        jobs.forecast_ledger_upsert,
    ):
        assert_same_rows(
            to_pandas(job(spark, str(source))),
            run_sql(source, getattr(jobs_sql, job.__name__.upper())),
        )
