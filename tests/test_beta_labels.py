"""Check that incremental beta labels match a full recompute while reading only a small part of the history."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from panelcast.sources.manifest import Manifest
from panelcast.streaming import beta_labels, jobs, jobs_sql
from panelcast.streaming.beta_labels import COLUMNS, BetaLabels
from tests.awkward_tables import ENTITIES, make_edge_case_tables, write_source
from tests.brute_force import KEYS
from tests.compare import assert_same_rows, run_sql

MESSAGE_SCHEMA = pa.schema(
    {
        "timestamp": pa.int64(),
        "id": pa.int64(),
        "message_id": pa.int64(),
        "y": pa.float64(),
    }
)
HORIZON = 4


def make_messages(spark, messages: list[tuple]):
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(MESSAGE_SCHEMA.names, row)) for row in messages], MESSAGE_SCHEMA
        )
    )


def reference_labels(messages: list[tuple]) -> pd.DataFrame:
    """Compute the expected labels from the full history. Panel rows are passed as messages with a null message_id."""
    pdf = pd.DataFrame(messages, columns=MESSAGE_SCHEMA.names).sort_values(
        "message_id", na_position="first"
    )
    pdf = pdf.drop_duplicates(KEYS, keep="last").sort_values(KEYS, ignore_index=True)
    pdf["market"] = pdf.groupby("timestamp").y.transform("mean").fillna(0)
    pdf[["frame_end", "beta", "ols_beta"]] = np.nan
    for _, history in pdf.groupby("id"):
        for start in range(len(history) - HORIZON + 1):
            window = history[start : start + HORIZON]
            pdf.loc[window.index[0], "frame_end"] = window.timestamp.max()
            if start and window.y.notna().all():
                slopes = (
                    window.market @ window.y / (window.market @ window.market),
                    np.polyfit(window.market, window.y, 1)[0],
                )
                pdf.loc[window.index[0], ["beta", "ols_beta"]] = slopes
    return pdf[list(COLUMNS)]


def test_merges_late_rows_anywhere_in_sparse_histories(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(beta_labels, "CELL_PERIODS", 2)
    rng = np.random.default_rng(0)
    periods_by_entity = {
        0: range(-9, 60),
        1: range(-9, 60, 2),
        2: range(40, 60),
        3: range(5),
        4: (20, 33, 46),
        5: range(2, 7),
    }
    history = [
        (period, entity, None, rng.normal())
        for entity, periods in periods_by_entity.items()
        for period in periods
    ]
    batches = {
        "new periods, and an entity that returns": [
            (60, 0, 1, 0.3),
            (61, 0, 2, 0.1),
            (61, 3, 3, 0.7),
            (61, 9, 4, 0.2),
        ],
        "a row long before an entity's first": [(-7, 2, 5, 0.4)],
        "a row that fills a frame which ends far away": [
            (8, 4, 6, 0.5),
            (9, 4, 7, -0.5),
        ],
        "rows within a history and before all others": [
            (22, 1, 8, 0.9),
            (24, 1, 9, 0.8),
            (-30, 0, 10, 0.1),
        ],
        "corrections, a blank, a repeat and a loser": [
            (4, 5, 11, 2.0),
            (30, 0, 12, None),
            *[(60, 0, 0, 9.0)] * 2,
        ],
    }
    labels = BetaLabels(spark, str(tmp_path))
    labels.start(make_messages(spark, history), HORIZON)
    for batch in batches.values():
        labels.merge(
            make_messages(spark, [*batch, (None, 1, 98, 1.0), (1, None, 99, 1.0)])
        )
        history += batch
        assert_same_rows(labels.read(), reference_labels(history), KEYS)


def test_merging_random_batches_matches_full_recompute(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(beta_labels, "CELL_PERIODS", 3)
    rng = np.random.default_rng(1)
    history = [
        (int(period), entity, None, rng.normal())
        for entity in range(40)
        for period in rng.integers(120)
        + np.cumsum(rng.integers(1, 5, rng.integers(1, 12)))
    ]
    labels = BetaLabels(spark, str(tmp_path))
    labels.start(make_messages(spark, history), HORIZON)
    for batch_size in (1, 3, 8, 30):
        keys = zip(
            rng.integers(150, size=batch_size).tolist(),
            rng.integers(45, size=batch_size).tolist(),
        )
        batch = [(*key, len(history) + i, rng.normal()) for i, key in enumerate(keys)]
        labels.merge(make_messages(spark, batch))
        history += batch
        assert_same_rows(labels.read(), reference_labels(history), KEYS)


def test_merge_prunes_partitions_and_recovers_from_failed_commit(
    spark, tmp_path, monkeypatch
):
    history = [
        (period, entity, None, np.sin(period * entity + 1))
        for period in range(160)
        for entity in range(3)
    ]
    history += [(100, entity, None, 0.5) for entity in range(3, 250)]
    labels = BetaLabels(spark, str(tmp_path))
    partitions_read = []
    original_read_folders = beta_labels.read_folders
    labels.start(make_messages(spark, history), HORIZON)

    def spy_read_folders(session, path, schema, folders):
        partitions_read.append(
            {folder.split("=")[-2].removesuffix("/side") for folder in folders}
        )
        return original_read_folders(session, path, schema, folders)

    def fail_commit(*_):
        raise OSError("storage is down")

    batch = [(42, 1, 1, 5.0), (160, 2, 2, 1.0)]
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="storage is down"
    ):
        patch.setattr(beta_labels, "read_folders", spy_read_folders)
        patch.setattr(Manifest, "commit", fail_commit)
        labels.merge(make_messages(spark, batch))
    assert partitions_read[0] == {"first0", "open96", "open152"}
    assert set().union(*partitions_read[1:]) == {
        "first0",
        "filled40",
        "filled48",
        "open152",
    }
    assert {folder.parent.name for folder in tmp_path.glob("*/*/side=1")} == {
        "cell=filled40",
        "cell=open152",
    }
    assert_same_rows(labels.read(), reference_labels(history), KEYS)

    for _ in range(2):
        labels.merge(make_messages(spark, batch))
    labels.start(make_messages(spark, []))
    assert_same_rows(labels.read(), reference_labels(history + batch), KEYS)


def test_starts_from_empty_history(spark, tmp_path):
    labels = BetaLabels(spark, str(tmp_path))
    batch = [(period, 1, period, period / 7) for period in range(6)]
    with pytest.raises(FileNotFoundError):
        labels.read()
    labels.start(make_messages(spark, []), HORIZON)
    for messages in ([], batch):
        labels.merge(make_messages(spark, messages))
    assert_same_rows(labels.read(), reference_labels(batch), KEYS)


def test_job_resumes_and_completes_windows_spanning_panel_and_feed(spark, tmp_path):
    source = write_source(
        tmp_path / "in", {"factor_panel": make_edge_case_tables()["factor_panel"]}
    )
    for batch_index, periods in enumerate([range(135, 150), range(125, 137)]):
        keys = [(period, entity) for period in periods for entity in ENTITIES]
        rows = [
            dict(
                zip(
                    MESSAGE_SCHEMA.names, (*key, 1000 * batch_index + i, np.cos(i) / 50)
                )
            )
            for i, key in enumerate(keys)
        ]
        feed = pa.Table.from_pylist(
            rows, MESSAGE_SCHEMA.append(pa.field("sent_at", pa.timestamp("us", "UTC")))
        )
        write_source(source / "return_feed.parquet", {f"part-{batch_index}": feed})
        labels = jobs.stream_beta_labels(spark, str(source), f"{tmp_path}/out")
        assert_same_rows(labels, run_sql(source, jobs_sql.STREAM_BETA_LABELS))
        assert (
            labels.where(
                "message_id IS NULL AND frame_end > 131 AND beta IS NOT NULL"
            ).count()
            > 0
        )
