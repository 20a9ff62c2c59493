import hashlib

import pytest
from pyspark.sql.functions import col

from panelcast.llm import jobs
from panelcast.llm.merkle import (
    changed_paragraphs,
    tree_similarity,
    merkle_tree,
    with_fingerprints,
)
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    collect_by_id,
    make_documents,
    read_sample_texts,
    with_clashing_columns,
)

DEFAULT_TABLES = ["sf0.001"]

LINES = [f"line {number:03}" for number in range(100)]


def reference_merkle_root(text: str | None) -> str:
    def digest(*parts: str) -> str:
        return hashlib.sha256(":".join(parts).encode()).hexdigest()

    sections = [[]]
    for line in (text or "").split("\n"):
        sections[-1].append(digest(line))
        if not line or digest(line)[0] in "01":
            sections.append([])
    return digest(
        "root", *(digest("section", *leaves) for leaves in sections if leaves)
    )


def compare(spark, old_lines: list[str], new_lines: list[str]) -> tuple:
    pair_df = spark.createDataFrame(
        [("\n".join(old_lines), "\n".join(new_lines))], "old string, new string"
    )
    trees_df = pair_df.select(
        *(merkle_tree(col(name)).alias(name) for name in pair_df.columns)
    )
    removed = changed_paragraphs(trees_df.old, trees_df.new)
    added = changed_paragraphs(trees_df.new, trees_df.old)
    return tuple(
        trees_df.select(
            removed["number"],
            added["number"],
            tree_similarity(trees_df.old, trees_df.new),
        ).collect()[0]
    )


def test_roots_match_reference_without_python_udfs(spark, source):
    fingerprints_df = jobs.document_fingerprints(spark, source)
    assert collect_by_id(fingerprints_df, "fingerprint") == {
        doc_id: reference_merkle_root(text)
        for doc_id, text in read_sample_texts(source).items()
    }
    assert (
        "Python" not in fingerprints_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize(
    "new, expected",
    [
        (LINES, ([], [], 1.0)),
        (LINES[:40] + ["line ..."] + LINES[41:], ([40], [40], 0.99)),
        (["line ..."] + LINES[:-1], ([99], [0], 0.99)),
        (LINES[50:] + LINES[:50], ([], [], 1.0)),
        (["other"], (list(range(100)), [0], 0.0)),
    ],
    ids=["equal", "replaced", "shifted", "reordered", "unrelated"],
)
def test_tree_diff_locates_changed_paragraphs(spark, new, expected):
    assert compare(spark, LINES, new) == expected


def test_long_texts_are_compared_without_truncation(spark):
    lines = [f"line {number}" for number in range(100_000)]
    removed, added, _ = compare(
        spark, lines, [line + "!" * (number % 2) for number, line in enumerate(lines)]
    )
    assert removed == added == list(range(1, 100_000, 2))


def test_edge_case_rows(spark):
    texts = [
        (1, None),
        (2, ""),
        (None, "\n"),
        (3, "a\n\nb"),
        (3, "a\n\nb"),
        (4, "a\nb\n"),
    ]
    rows = with_fingerprints(
        with_clashing_columns(make_documents(spark, texts))
    ).collect()
    assert [row.fingerprint for row in rows] == [
        reference_merkle_root(text) for _, text in texts
    ]
    assert len({row.fingerprint for row in rows}) == 4
    assert_clashing_columns_preserved(rows)
    assert with_fingerprints(make_documents(spark, {})).collect() == []
