import random

import pytest

from panelcast.llm import jobs
from panelcast.llm.decontamination import contamination_report, drop_contaminated
from panelcast.llm.positional_index import (
    Phrases,
    build_index,
    find_matching_passages,
    search,
)
from panelcast.llm.tables import stored
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    collect_by_id,
    make_documents,
    random_text,
    read_sample_rows,
    read_sample_texts,
    with_clashing_columns,
)

DEFAULT_TABLES = ["sf0.01"]

REPORT_COLUMNS = ("n_words", "n_hit", "n_items", "items_sha256", "contaminated")


def make_benchmark(spark, items):
    return make_documents(spark, items).toDF("item_id", "text")


def test_job_matches_brute_force(spark, source):
    items = [
        (row["item_id"], row["text"]) for row in read_sample_rows(source, "benchmark")
    ]
    report = collect_by_id(jobs.benchmark_contamination(spark, source), *REPORT_COLUMNS)
    assert report == brute_force.contamination(read_sample_texts(source), items)
    assert any(row[-1] for row in report.values())


@pytest.mark.parametrize("slop", [0, 2])
def test_search_matches_brute_force_over_many_segments_and_blocks(
    spark, tmp_path, slop
):
    rng = random.Random(1)
    texts, items = (
        {
            n: " ".join(rng.choices("aaabbcd", k=rng.randrange(word_limit)))
            for n in range(count)
        }
        for count, word_limit in ((60, 30), (12, 7))
    )
    for predicate in ("doc_id < 30", "doc_id >= 30"):
        index = build_index(
            make_documents(spark, texts).filter(predicate), segment_bytes=200
        )
        index.coalesce(1).write.mode("append").parquet(str(tmp_path / "index"))
    matches_df = search(
        spark.read.parquet(str(tmp_path / "index")),
        make_benchmark(spark, items),
        4,
        slop,
        block_phrases=8,
    )
    expected = [
        (doc_id, item_id, start, end, end - start - len(phrase))
        for doc_id, text in texts.items()
        for item_id, item in items.items()
        for phrase in set(brute_force.word_ngrams(item.split(), 4))
        for start, end in brute_force.proximity_matches(text.split(), phrase, slop)
    ]
    assert sorted(
        (row.document.doc_id, *row[1:]) for row in matches_df.collect()
    ) == sorted(expected)


def test_instruction_shared_by_all_items_yields_one_passage_per_document(spark):
    instruction = random_text(0, 14)
    items = {n: f"{instruction} {random_text(n, 12)}" for n in range(1, 200)}
    texts = {
        n: f"{random_text(-n - 500, 5)} {items[n] if n % 50 == 1 else instruction}"
        for n in range(150)
    }
    corpus_df = make_documents(spark, texts)
    benchmark_df = make_benchmark(spark, items)
    assert find_matching_passages(
        stored(build_index(corpus_df), "index"), Phrases.of(benchmark_df, 10)
    ).count() == len(texts)
    assert collect_by_id(
        contamination_report(corpus_df, benchmark_df), *REPORT_COLUMNS
    ) == brute_force.contamination(texts, items.items())


def test_handles_edge_case_rows(spark):
    question = random_text(1, 14)
    words = question.split()
    items = [
        (10, question),
        (10, question),
        (9, " ".join(words[2:])),
        (2, "Short item!"),
        (None, "nameless"),
    ]
    items += [(3, None), (4, " ?! ")]
    texts = [
        (1, None),
        (2, ""),
        (None, "a SHORT, item"),
        (None, "clean"),
        (3, question),
        (3, question),
        (4, " ".join(words[:7])),
        (5, " ".join(words[7:])),
        (6, "nameless"),
        (7, f"{random_text(2, 200_000)} {question}"),
    ]
    corpus_df = with_clashing_columns(make_documents(spark, texts))
    benchmark_df = with_clashing_columns(make_benchmark(spark, items))
    report = (
        contamination_report(corpus_df, benchmark_df)
        .select("doc_id", *REPORT_COLUMNS)
        .collect()
    )
    expected = [
        (doc_id, *brute_force.contamination({0: text}, items)[0])
        for doc_id, text in texts
    ]
    assert sorted(map(tuple, report), key=repr) == sorted(expected, key=repr)

    clean_rows = drop_contaminated(corpus_df, benchmark_df).collect()
    assert {row[:2] for row in clean_rows} == {
        row for row, expected_row in zip(texts, expected) if not expected_row[-1]
    }
    assert len(clean_rows) == 5
    assert_clashing_columns_preserved(clean_rows)


def test_handles_empty_tables(spark):
    assert (
        contamination_report(
            make_documents(spark, {}), make_benchmark(spark, {1: "a b"})
        ).collect()
        == []
    )
    assert collect_by_id(
        contamination_report(
            make_documents(spark, {1: "a b"}), make_benchmark(spark, {})
        ),
        "n_hit",
    ) == {1: 0}
    assert collect_by_id(
        contamination_report(
            make_documents(spark, {1: None}), make_benchmark(spark, {1: "a"})
        ),
        "n_hit",
    ) == {1: 0}
