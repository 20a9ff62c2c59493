from collections import Counter

import pytest
from pyspark.sql.functions import lit, try_parse_url

from panelcast.llm import jobs, jobs_sql, line_dedup
from panelcast.llm.line_dedup import remove_boilerplate
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    collect_by_id,
    read_sample_rows,
    with_clashing_columns,
)

DEFAULT_TABLES = ["sf0.01"]


def make_pages(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, source string, text string")


def test_job_matches_sql_reference(spark, source):
    cleaned_df = jobs.boilerplate_free_texts(spark, source)
    assert_same_rows(cleaned_df, run_sql(source, jobs_sql.BOILERPLATE_FREE_TEXTS))
    assert cleaned_df.filter("n_dropped_lines > 0").count() > 0


def test_job_matches_python_reference(spark, source):
    rows = read_sample_rows(source, "documents")
    distinct_pages = {
        (row["source"], row["text"]) for row in rows if row["text"] is not None
    }
    pages_per_host = Counter(host for host, _ in distinct_pages)
    line_counts = Counter(
        (host, line)
        for host, text in distinct_pages
        for line in {raw_line.strip() for raw_line in text.split("\n")}
    )
    frequent_lines = {
        (host, line)
        for (host, line), n in line_counts.items()
        if line and n > 1 and n / pages_per_host[host] > 0.05
    }

    def drop_frequent_lines(host: str, text: str) -> str:
        return "\n".join(
            line
            for line in text.split("\n")
            if (host, line.strip()) not in frequent_lines
        )

    expected = {
        row["doc_id"]: row["text"] and drop_frequent_lines(row["source"], row["text"])
        for row in rows
    }
    assert collect_by_id(jobs.boilerplate_free_texts(spark, source), "text") == expected


def test_ratio_threshold_is_independent_of_host_size(spark):
    percent_by_line = {"on four in a hundred": 4, "on six in a hundred": 6}
    rows = [
        (
            n_pages + n,
            str(n_pages),
            "\n".join(
                [
                    f"story {n}",
                    *(
                        line
                        for line in percent_by_line
                        if 100 * n < percent_by_line[line] * n_pages
                    ),
                ]
            ),
        )
        for n_pages in (50, 1000)
        for n in range(n_pages)
    ]
    cleaned_texts = collect_by_id(remove_boilerplate(make_pages(spark, rows)), "text")
    assert cleaned_texts[50] == cleaned_texts[1000] == "story 0\non four in a hundred"


def test_shuffle_join_matches_broadcast_join(spark, source, no_broadcast, monkeypatch):
    monkeypatch.setattr(line_dedup, "BROADCAST_BYTES", 0)
    assert_same_rows(
        jobs.boilerplate_free_texts(spark, source),
        run_sql(source, jobs_sql.BOILERPLATE_FREE_TEXTS),
    )


def test_line_frequency_is_computed_per_host(spark):
    small_host_rows = [
        (n, f"https://small.example/{n}", f"Menu\nstory {n}") for n in range(3)
    ]
    large_host_rows = [
        (n, f"https://large.example/{n}", "Menu\n" * (n < 15) + f"story {n}")
        for n in range(10, 20)
    ]
    host = try_parse_url("source", lit("HOST"))
    cleaned_texts = collect_by_id(
        remove_boilerplate(
            make_pages(spark, small_host_rows + large_host_rows), host, ratio=0.5
        ),
        "text",
    )
    assert cleaned_texts == {n: f"story {n}" for n, _, _ in small_host_rows} | {
        n: text for n, _, text in large_host_rows
    }


@pytest.mark.parametrize("broadcast_bytes", [line_dedup.BROADCAST_BYTES, 0])
def test_edge_case_rows(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(line_dedup, "BROADCAST_BYTES", broadcast_bytes)
    long_text = "\n".join(f"line {n}" for n in range(100_000))
    rows = [
        (1, None, " Menu\r\n\nfirst\nMenu"),
        (None, None, "Menu"),
        (2, None, None),
        (3, None, ""),
        (4, "alone", "again\nagain\nagain"),
        (5, "mirror", "an article"),
        (5, "mirror", "an article"),
        (6, "template", f"{long_text}\nown"),
        (7, "template", long_text),
    ]
    cleaned_rows = remove_boilerplate(
        with_clashing_columns(make_pages(spark, rows)), ratio=0.6
    ).collect()
    cleaned_rows.sort(key=lambda row: [doc_id for doc_id, *_ in rows].index(row.doc_id))
    assert [
        (row.doc_id, row.text, row.n_lines, row.n_dropped_lines) for row in cleaned_rows
    ] == [
        (1, "\nfirst", 4, 2),
        (None, "", 1, 1),
        (2, None, 0, 0),
        (3, "", 1, 0),
        (4, "again\nagain\nagain", 3, 0),
        (5, "an article", 1, 0),
        (5, "an article", 1, 0),
        (6, "own", 100_001, 100_000),
        (7, "", 100_000, 100_000),
    ]
    assert_clashing_columns_preserved(cleaned_rows)


def test_empty_input(spark):
    assert remove_boilerplate(make_pages(spark, [])).collect() == []
