"""Tests for sinks, the model store, the submission ledger, the shared directory and the CLI."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from panelcast.__main__ import main
from panelcast.session import apply_defaults
from panelcast.sources import schemas
from panelcast.sources.files import Location
from panelcast.sources.model_store import get_current_version_path, publish
from panelcast.sources.sinks import read_stored, write_by_period
from panelcast.sources.tables import read_panel
from panelcast.streaming.ledger import SubmissionLedger
from panelcast.workspace import (
    materialize_and_cleanup,
    materialize,
    get_shared_dir,
    temporary_tables,
)
from tests.compare import column


def test_overwrite_replaces_only_matching_period_partitions(spark, tmp_path):
    initial_df = spark.createDataFrame(
        [(-1, 1), (2, 1), (2, 2)], "timestamp bigint, id bigint"
    )
    write_by_period(initial_df, str(tmp_path))
    write_by_period(
        spark.createDataFrame([(2, 3), (2**40, 1)], initial_df.schema), str(tmp_path)
    )
    stored_df = read_stored(spark, str(tmp_path), initial_df.schema)
    assert sorted(map(tuple, stored_df.collect())) == [(-1, 1), (2, 3), (2**40, 1)]
    assert column(read_stored(spark, str(tmp_path), initial_df.schema, [2]), "id") == [
        3
    ]


def test_failed_publish_keeps_previous_version_current(spark, tmp_path):
    store_path, df = str(tmp_path), spark.range(1)
    with pytest.raises(FileNotFoundError):
        get_current_version_path(spark, store_path)
    first_version = publish(spark, store_path, {"terms": df, "bins": df})
    with pytest.raises(PySparkException, match="stopped"):
        publish(
            spark,
            store_path,
            {
                "terms": df,
                "bins": df.select(raise_error("stopped").cast("int").alias("x")),
            },
        )
    assert get_current_version_path(spark, store_path) == first_version
    second_version = publish(spark, store_path, {"terms": df, "bins": df})
    assert (
        get_current_version_path(spark, store_path) == second_version != first_version
    )


def test_publish_prunes_versions_beyond_retention_limit(spark, tmp_path):
    file_counts = []
    for version in range(8):
        publish(
            spark, str(tmp_path), {"scores": spark.range(version, version + 1)}, keep=3
        )
        file_counts.append(len(list(tmp_path.rglob("*"))))
    assert len(set(file_counts[2:])) == 1
    assert column(
        spark.read.parquet(
            f"{get_current_version_path(spark, str(tmp_path))}/scores.parquet"
        ),
        "id",
    ) == [7]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0, 1)])
def test_ledger_merge_is_idempotent_and_order_independent(spark, tmp_path, order):
    loads = [
        [
            ("a", 1, 1, 1, 0.1),
            ("a", 1, 2, 1, 0.2),
            ("A", 1, 1, 1, 0.3),
            ("a", 2, 1, 1, 0.4),
        ],
        [("a", 1, 3, 2, 0.5), ("a", 1, 3, 2, 0.5)],
        [("a", 1, 1, 2, None)],
    ]
    ledger = SubmissionLedger(spark, str(tmp_path))
    assert ledger.read().count() == 0
    for index in order:
        ledger.merge(
            spark.createDataFrame(
                [(*row, None) for row in loads[index]], schemas.SUBMISSIONS
            )
        )
    assert set(map(tuple, ledger.read().collect())) == {
        *loads[0][2:],
        *loads[1],
        *loads[2],
    }


def test_intermediate_tables_are_written_to_shared_dir(spark):
    files = materialize(spark.range(3), "test").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_temporary_tables_removes_only_tables_created_in_its_scope(spark):
    before = materialize(spark.range(3), "test").inputFiles()[0]
    with temporary_tables():
        within = materialize(spark.range(3), "test").inputFiles()[0]
    after = materialize(spark.range(3), "test").inputFiles()[0]
    assert [Location(spark, file).exists() for file in (before, within, after)] == [
        True,
        False,
        True,
    ]


def test_shared_dir_must_be_configured_on_a_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


def test_materialize_and_cleanup_removes_intermediate_tables(spark, new_tables):
    result = materialize_and_cleanup(
        lambda: materialize(spark.range(3), "behind").filter("id > 0"), "result"
    )
    assert (new_tables(), result.count()) == (["result"], 2)


def test_user_config_is_not_overridden(spark, awkward, configure):
    key = "spark.sql.codegen.hugeMethodLimit"
    configure(key, 9000)
    apply_defaults(spark)
    assert spark.conf.get(key) == "9000"
    spark.conf.unset(key)
    read_panel(spark, awkward)
    assert spark.conf.get(key, None) is None
    apply_defaults(spark)
    assert spark.conf.get(key) == "8000"


def test_cli_passes_options_and_rerun_overwrites_output(spark, awkward, tmp_path):
    for penalty in ("0.0001", "10"):
        main(
            [
                "elastic_net_fit",
                "--source",
                awkward,
                "--output",
                str(tmp_path),
                "--penalty",
                penalty,
            ]
        )
    assert (
        column(spark.read.parquet(f"{tmp_path}/model_terms.parquet"), "penalty")
        == [10] * 17
    )
    assert column(
        spark.read.parquet(f"{tmp_path}/result.parquet").filter("coef != 0"), "term"
    ) == ["intercept"]
