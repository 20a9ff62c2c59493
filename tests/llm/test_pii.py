"""Tests for PII detection and redaction. All addresses and numbers in this module are synthetic."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm import jobs
from panelcast.llm.boosting import BoostedTrees, fit_platt_scaling, probability
from panelcast.llm.pii import LABELLED_SCHEMA, PiiDetector
from panelcast.llm.pii_candidates import KINDS, find_candidates
from panelcast.llm.pii_examples import generate_example_texts
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    collect_by_id,
    make_documents,
    read_sample_texts,
    with_clashing_columns,
)

DEFAULT_TABLES = ["sf0.01"]


def reference_strict_spans(text: str) -> list[tuple[str, int, int]]:
    """Find strict spans using one regex and one validator per PII kind."""

    def is_valid_card(match: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", match)][::-1]
        luhn_sum = sum(digits[::2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in digits[1::2]
        )
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(re.findall("[0-9]", match)) <= 15,
        ),
    }
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def detector(spark):
    return PiiDetector.from_examples(spark)


@settings(max_examples=2000, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"@@..--  +()_a/é٣019",
                "b.c",
                "1.2.",
                "256",
                "0000",
                "4242 4242",
                "+44 20",
            ]
        )
    )
)
def test_strict_spans_match_regex_reference(fragments):
    text = "".join(fragments)
    assert sorted(span[:3] for span in find_candidates(text) if span.strict) == sorted(
        reference_strict_spans(text)
    )


def test_job_keeps_all_strict_spans_and_adds_only_card_and_phone_numbers(spark, source):
    rows_by_id = {
        row.doc_id: row for row in jobs.personal_data_spans(spark, source).collect()
    }
    texts, n_added = read_sample_texts(source), 0
    assert rows_by_id.keys() == texts.keys()
    for doc_id, text in texts.items():
        row, strict_spans = rows_by_id[doc_id], reference_strict_spans(text or "")
        serialized_spans = [":".join(map(str, span)) for span in strict_spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in strict_spans) for kind in KINDS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans
        patterns = {
            "card": r"\b[0-9]{16}\b",
            "phone": r"\+1 \([0-9]{3}\) [0-9]{3}-[0-9]{4}",
        }
        pattern_matches = {
            f"{kind}:{m.start()}:{m.end()}"
            for kind in patterns
            for m in re.finditer(patterns[kind], text or "")
        }
        assert set(row.spans.split(",")) - {""} == pattern_matches | set(
            serialized_spans
        )
        n_added += row.n_spans - len(strict_spans)
    assert n_added > 0


def test_accuracy_and_calibration_on_unseen_texts(detector):
    texts, labels = zip(*generate_example_texts(1500, seed=1))
    true_spans = {
        (text_index, *span) for text_index, spans in enumerate(labels) for span in spans
    }
    candidates = {
        (text_index, *span[:3]): span.strict
        for text_index, text in enumerate(texts)
        for span in find_candidates(text)
    }
    assert len(true_spans & candidates.keys()) > 0.99 * len(true_spans)
    assert len(true_spans & candidates.keys()) < 0.4 * len(candidates)

    detected = {
        (text_index, *span[:3]): span
        for text_index, spans in enumerate(detector.spans_of(texts))
        for span in spans
    }
    non_strict_probs = {
        key: span.probability for key, span in detected.items() if not span.strict
    }
    assert len(true_spans & (detected.keys() - non_strict_probs.keys())) < 0.5 * len(
        true_spans
    )
    assert len(true_spans & detected.keys()) > 0.96 * len(true_spans)
    assert len(true_spans & non_strict_probs.keys()) > 0.96 * len(non_strict_probs)
    assert sum(non_strict_probs.values()) == pytest.approx(
        len(true_spans & non_strict_probs.keys()), rel=0.04
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Please call 2025550143 after lunch.", [("phone", "2025550143")]),
        ("Please quote invoice 2025550143 when paying.", []),
        ("It was 4111 1111 1111 1112, I think.", [("card", "4111 1111 1111 1112")]),
        ("Your tracking number is 4111 1111 1111 1112.", []),
        (
            "Ask (202) 555-0143 or kim [at] example [dot] org.",
            [("phone", "(202) 555-0143"), ("email", "kim [at] ex")],
        ),
        (
            "+1 (202) 555-0143 192.0.2.117",
            [("phone", "+1 (202) 555-0143"), ("ip", "192.0.2.117")],
        ),
        (
            "seen from 2001:db8:85a3::8a2e:370:7334 at 12:30:45",
            [("ip", "2001:db8:85a3::8a2e:370:7334")],
        ),
        (
            "We met at example.com on 2019-03-14; pi is 3.1415926535897932 and 1 250 000 came.",
            [],
        ),
    ],
)
def test_detection_uses_format_and_context(detector, text, expected):
    (spans,) = detector.spans_of([text])
    assert [span.kind for span in spans] == [kind for kind, _ in expected]
    assert all(
        text[span.start : span.end].startswith(prefix)
        for span, (_, prefix) in zip(spans, expected)
    )


def test_redacts_edge_case_rows(spark, detector):
    long_text = (
        "a" * 1_000_000
        + " "
        + "7" * 100_000
        + ", @x.y" * 20_000
        + " word" * 200_000
        + " "
    )
    cases = [
        (1, None, None),
        (2, "", ""),
        (None, "\N{ROCKET} kim@example.org!", "\N{ROCKET} [EMAIL]!"),
        (3, "to josé.lee@example.com now", "to [EMAIL] now"),
        (4, "192.0.2.1@example.org", "[EMAIL]"),
        (4, "192.0.2.1@example.org", "[EMAIL]"),
        (5, long_text + "+44 20 7946 0958", long_text + "[PHONE]"),
    ]
    rows = detector.redact(
        with_clashing_columns(make_documents(spark, [case[:2] for case in cases]))
    ).collect()
    assert [(row.doc_id, row.text) for row in rows] == [case[::2] for case in cases]
    assert [span[:4] for span in rows[4].pii_spans] == [
        ("email", 0, 21, True),
        ("ip", 0, 9, True),
    ]
    assert_clashing_columns_preserved(rows)


def test_fit_learns_policy_from_custom_labels(spark):
    rows = [
        (f"badge {n * 7919 + 10**7} of the staff", [("phone", 6, 14)])
        for n in range(200)
    ]
    rows += [(f"lot {n * 7919 + 10**15} was sold", []) for n in range(200)] + [
        (None, []),
        ("1234567", None),
    ]
    detector = PiiDetector.fit(
        with_clashing_columns(spark.createDataFrame(rows, LABELLED_SCHEMA)),
        max_spans=300,
    )
    (spans,) = detector.spans_of(["both 55500123 and 4111111111111112"])
    assert [span[:3] for span in spans] == [("phone", 5, 13)]


def test_accuracy_metrics_match_detected_spans_at_each_threshold(spark, detector):
    examples = (
        generate_example_texts(400, seed=2)
        + [("nobody@home", [("email", 0, 11), ("email", 0, 11), None])] * 2
    )
    labelled_df = spark.createDataFrame(
        [*examples, (None, []), ("", []), ("kim@example.org", None)], LABELLED_SCHEMA
    )
    metrics = {
        row[:2]: row
        for row in detector.accuracy(with_clashing_columns(labelled_df)).collect()
    }
    texts, labels = zip(*examples)
    true_spans = {
        (*span, text_index)
        for text_index, spans in enumerate(labels)
        for span in spans
        if span
    }
    for threshold in (0, 0.02, 0.33, 0.97, 1):
        detected = {
            (*span[:3], text_index)
            for text_index, spans in enumerate(detector.spans_of(texts, threshold))
            for span in spans
        }
        for kind in KINDS:
            counts = tuple(
                sum(span[0] == kind for span in spans)
                for spans in (true_spans, detected, true_spans & detected)
            )
            assert metrics[kind, threshold][2:5] == counts

    selected_threshold = detector.threshold_for(labelled_df, 0.9)
    min_recalls = [
        min(metrics[kind, threshold].recall for kind in KINDS)
        for threshold in (selected_threshold, round(selected_threshold + 0.01, 2))
    ]
    assert min_recalls[0] >= 0.9 > min_recalls[1]
    with pytest.raises(ValueError, match="no threshold"):
        detector.threshold_for(labelled_df, 1.0)


def test_detector_save_load_round_trip(spark, detector, tmp_path):
    detector.save(spark, f"{tmp_path}/detector")
    texts = [text for text, _ in generate_example_texts(200, seed=3)]
    assert PiiDetector.load(spark, f"{tmp_path}/detector").spans_of(
        texts
    ) == detector.spans_of(texts)
    make_documents(spark, {1: "Ask (202) 555-0143 or kim@example.org"}).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    for threshold, expected_phone in ((0.3, "[PHONE]"), (1.0, "(202) 555-0143")):
        redacted_df = jobs.redacted_texts(
            spark, str(tmp_path), f"{tmp_path}/detector", threshold
        )
        assert collect_by_id(redacted_df, "text") == {
            1: f"Ask {expected_phone} or [EMAIL]"
        }


def test_empty_input(spark, detector):
    assert detector.redact(make_documents(spark, {})).collect() == []
    assert detector.accuracy(spark.createDataFrame([], LABELLED_SCHEMA)).collect() == []
    untrained = PiiDetector.fit(spark.createDataFrame([], LABELLED_SCHEMA))
    redacted_df = untrained.redact(
        make_documents(spark, {1: "(202) 555-0143, kim@example.org"})
    )
    assert collect_by_id(redacted_df, "text") == {1: "(202) 555-0143, [EMAIL]"}


def test_boosting_learns_interaction_and_platt_scaling_recovers_coefficients():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(6000, 3))
    labels = features[:, 0] * features[:, 1] > 0
    model = BoostedTrees.fit(features[:3000], labels[:3000])
    assert ((model.log_odds(features[3000:]) > 0) == labels[3000:]).mean() > 0.96
    sampled_labels = rng.random(6000) < probability(2 * features[:, 2] - 1)
    assert fit_platt_scaling(features[:, 2], sampled_labels) == pytest.approx(
        (2, -1), abs=0.15
    )
