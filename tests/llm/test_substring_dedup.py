import numpy as np

from panelcast.llm import jobs
from panelcast.llm.paragraph_minhash import Banding
from panelcast.llm.substring_dedup import remove_duplicate_substrings
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    collect_by_id,
    make_documents,
    random_text,
    read_sample_texts,
    with_clashing_columns,
    with_words_replaced,
)

DEFAULT_TABLES = ["sf0.01"]


def test_tuned_banding_meets_target_recall_at_threshold():
    banding = Banding.tuned(0.8, 0.999)
    assert banding.recall(0.8) >= 0.999 and banding.recall(0.2) < 0.01
    hashes = np.random.default_rng(0).integers(0, 2**64, (20_000, 50), np.uint64)
    left, right = (
        np.array(banding.buckets(subset.ravel(), np.arange(20_001) * 45).to_pylist())
        for subset in (hashes[:, :45], hashes[:, 5:])
    )
    assert (left == right).any(axis=1).mean() >= 0.998


def test_job_matches_brute_force(spark, source):
    texts = read_sample_texts(source)
    cleaned = collect_by_id(
        jobs.repeat_free_texts(spark, source),
        "text",
        "has_repeats",
        "n_removed_words",
        "removed_spans",
    )
    expected = brute_force.words_after_substring_dedup(texts)
    assert {
        doc_id: brute_force.spaced_words(row[0]) for doc_id, row in cleaned.items()
    } == expected
    for doc_id, (text, has_repeats, n_removed, spans) in cleaned.items():
        assert has_repeats == (text != texts[doc_id])
        assert n_removed == sum(
            len(brute_force.spaced_words(texts[doc_id][start:end]))
            for start, end in spans
        )


def test_removes_injected_duplicates_and_handles_edge_cases(spark):
    paragraph = random_text(1, 90)
    passage = random_text(2, 51)
    short_text = random_text(3, 50)
    self_repeated = random_text(4, 60)
    long_text = random_text(5, 100_000)
    words = paragraph.split()
    # Replacing the middle word leaves no run of 51 consecutive words for exact matching to find.
    near_duplicate = " ".join([*words[:45], "changed", *words[46:]])
    dissimilar = with_words_replaced(paragraph, 0, 12)
    text_with_passage = f"{random_text(6, 80)} {passage} {random_text(7, 80)}"
    cases = [
        (1, f"{paragraph}\n{text_with_passage}\n{short_text}", None),
        (2, f"before\n{near_duplicate}\nafter", "before\nafter"),
        (3, dissimilar, None),
        (
            4,
            f"é {random_text(8, 70)} {passage} the end\n",
            f"é {random_text(8, 70)} the end\n",
        ),
        (5, passage.replace(" ", "\n", 30) + " more", "more"),
        (6, f"only fifty {short_text}", None),
        (7, f"{self_repeated}\n{self_repeated}", None),
        (7, f"{self_repeated}\n{self_repeated}", None),
        (8, paragraph, ""),
        (8, paragraph, ""),
        (None, paragraph, None),
        (9, None, None),
        (10, "", None),
        (11, f"{long_text} {passage}", long_text),
    ]
    rows = remove_duplicate_substrings(
        with_clashing_columns(make_documents(spark, [case[:2] for case in cases]))
    ).collect()
    expected = [
        (doc_id, text if cleaned is None else cleaned)
        for doc_id, text, cleaned in cases
    ]
    assert sorted(((row.doc_id, row.text) for row in rows), key=repr) == sorted(
        expected, key=repr
    )
    removed_counts = {
        row.doc_id: (row.n_removed_words, row.n_paragraph_words, row.n_passage_words)
        for row in rows
    }
    assert [removed_counts[doc_id] for doc_id in (1, 2, 4, 8)] == [
        (0, 0, 0),
        (90, 90, 0),
        (51, 0, 51),
        (90, 90, 90),
    ]
    assert_clashing_columns_preserved(rows)


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(make_documents(spark, {})).collect() == []
