import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from panelcast.llm.tables import read_table, stored
from tests.llm import brute_force
from tests.llm.corpora import collect_by_id, read_sample_rows, with_clashing_columns

DEFAULT_TABLES = ["sf0.001"]

EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "en", "a", 0),
    (None, "no id", None, None, None),
]
EDGE_CASE_ROWS += [(3, "said twice", "en", "a", 10)] * 2 + [
    (4, "very long " * 200_000, "en", None, None)
]


def run_stages(spark, docs, source) -> list:
    """Run the pipeline stages in order and return the input followed by each stage's output."""
    tables = [docs]
    for name, stage in corpus_pipeline.STAGES:
        tables.append(stored(stage(spark, tables[-1], source), name))
    assert all(table.dtypes == docs.dtypes for table in tables[:-1])
    return tables


def test_each_stage_consumes_previous_stage_output(spark, source, tmp_path):
    # Synthetic documents that language ID should drop: one with no letters and one of gibberish.
    invalid_rows = [
        (-1, "123 456", "en", "one", 7),
        (-2, "qzxj wvkq jjxz " * 20, None, "one", 300),
    ]
    sample_df = read_table(spark, source, "documents").withColumn("source", lit("one"))
    sample_df.union(
        spark.createDataFrame(invalid_rows, sample_df.schema)
    ).write.parquet(str(tmp_path / "documents.parquet"))
    read_table(spark, source, "benchmark").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )

    *tables, packed_df = run_stages(
        spark, read_table(spark, str(tmp_path), "documents"), source
    )
    raw, lang_filtered, line_deduped, doc_deduped, decontaminated = (
        collect_by_id(table, "text") for table in tables
    )
    assert (
        lang_filtered.items() < raw.items()
        and min(lang_filtered) >= 0
        and len(lang_filtered) > 0.95 * len(raw)
    )
    assert line_deduped.keys() == lang_filtered.keys() and line_deduped != lang_filtered
    assert collect_by_id(tables[2], "n_chars") == {
        doc_id: len(text) for doc_id, text in line_deduped.items()
    }
    assert doc_deduped == {
        canonical_id: line_deduped[canonical_id]
        for _, canonical_id in brute_force.jaccard_components(line_deduped).values()
    }
    items = [
        (row["item_id"], row["text"]) for row in read_sample_rows(source, "benchmark")
    ]
    report = brute_force.contamination(doc_deduped, items)
    assert decontaminated == {
        doc_id: text for doc_id, text in doc_deduped.items() if not report[doc_id][-1]
    }
    assert len(decontaminated) < len(doc_deduped) < len(line_deduped)
    assert {row.doc_id for row in packed_df.collect()} == decontaminated.keys()
    assert sorted(corpus_pipeline.run(spark, str(tmp_path)).collect()) == sorted(
        packed_df.collect()
    )


@pytest.mark.parametrize("empty", [False, True], ids=["odd rows", "no rows"])
def test_pipeline_handles_edge_case_and_empty_inputs(spark, source, empty):
    docs = spark.createDataFrame(
        [] if empty else EDGE_CASE_ROWS, read_table(spark, source, "documents").schema
    )
    *_, decontaminated_df, packed_df = run_stages(
        spark, with_clashing_columns(docs), source
    )
    assert collect_by_id(decontaminated_df, "n_chars") == (
        {} if empty else {None: 5, 3: 10, 4: 2_000_000}
    )
    assert {row.doc_id for row in packed_df.collect()} == (
        set() if empty else {None, 3, 4}
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [3, 3, 4, None]),
        ("line_dedup", [1, 2, 3, 3, 4, None]),
        ("jaccard_join", [1, 2, 3, 4, None]),
        ("decontamination", [1, 2, 3, 3, 4, None]),
        ("packing", [1, 2, 3, 3, 4, None]),
    ],
)
def test_each_stage_handles_edge_case_rows_without_changing_session_config(
    spark, source, name, kept
):
    docs = with_clashing_columns(
        spark.createDataFrame(
            EDGE_CASE_ROWS, read_table(spark, source, "documents").schema
        )
    )
    original_conf = spark.conf.getAll
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, source)
    result = result.filter("start = 0") if name == "packing" else result
    assert sorted((row.doc_id for row in result.collect()), key=repr) == kept
    assert spark.conf.getAll == original_conf
