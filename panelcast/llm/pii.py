"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Candidate generators produce overlapping spans (see ``pii_candidates``), and boosted trees score each one using format
and context features. Scores are calibrated per PII kind on held-out texts. Strict spans are always kept. Other spans
that meet the threshold are selected greedily by descending probability, skipping those that conflict.

Each document is processed entirely within the task that reads it, so no shuffle is needed.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    make_valid_utf8,
    posexplode,
    size,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from panelcast.llm.arrays import split_text_batches
from panelcast.llm.boosting import BoostedTrees, fit_platt_scaling, probability
from panelcast.llm.pii_candidates import (
    FEATURE_NAMES,
    KINDS,
    find_candidates,
    extract_features,
)
from panelcast.llm.pii_examples import generate_example_texts
from panelcast.llm.tables import load_arrays, save_arrays, unique_column_name

MAX_TRAINING_SPANS = 100_000
# Assumes a false negative (missed PII) costs twice as much as a false positive (unnecessary redaction).
THRESHOLD = 1 / 3
THRESHOLDS = tuple(step / 100 for step in range(101))
LABELLED_SCHEMA = (
    "text string, spans array<struct<kind string, start bigint, end bigint>>"
)

_SPANS_SCHEMA = "array<struct<kind string, start bigint, end bigint, strict boolean, probability double>>"
_CALIBRATION_MODULUS = 4
_BATCH_BYTES = 1 << 20
_CANDIDATE_BATCH_SIZE = 4096


class Span(NamedTuple):
    """A candidate span with the calibrated probability that it exactly matches PII of the given kind."""

    kind: str
    start: int
    end: int
    strict: bool
    probability: float


@dataclass(frozen=True)
class PiiDetector:
    """A boosted-tree PII classifier with a Platt scaling slope and intercept for each of the ``KINDS``."""

    trees: BoostedTrees
    calibration: np.ndarray

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, max_spans: int = MAX_TRAINING_SPANS
    ) -> "PiiDetector":
        """Train on ``LABELLED_SCHEMA`` rows, which must list every PII span in the text as code point offsets.

        At most ``max_spans`` candidates are sampled by hash. Candidates from a quarter of the texts are held out for
        calibration. Rows with a null in either column are dropped, and the rest are deduplicated. A detector trained
        without positive examples finds only strict spans.
        """
        texts_df = (
            labelled_df.select(make_valid_utf8("text").alias("text"), "spans")
            .dropna()
            .distinct()
        )
        examples_df = texts_df.withColumn("key", xxhash64("text")).mapInArrow(
            _label_candidates,
            "key bigint, number bigint, is_true boolean, features array<double>",
        )
        sample = (
            examples_df.orderBy(xxhash64("key", "number"), "is_true")
            .limit(max_spans)
            .toArrow()
        )
        features = (
            sample["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(FEATURE_NAMES))
        )
        labels = sample["is_true"].to_numpy()
        held_out = sample["key"].to_numpy() % _CALIBRATION_MODULUS == 0

        trees = BoostedTrees.fit(features[~held_out], labels[~held_out])
        if not labels[~held_out].any():
            return cls(trees, np.tile([0, -np.inf], (len(KINDS), 1)))
        kind_masks = (
            held_out & (features[:, FEATURE_NAMES.index(f"is_{kind}")] > 0)
            for kind in KINDS
        )
        return cls(
            trees,
            np.array(
                [
                    fit_platt_scaling(trees.log_odds(features[mask]), labels[mask])
                    for mask in kind_masks
                ]
            ),
        )

    @classmethod
    def from_examples(cls, spark: SparkSession) -> "PiiDetector":
        """Train on the library's built-in synthetic examples."""
        rows = pa.array(
            generate_example_texts(), to_arrow_type(DataType.fromDDL(LABELLED_SCHEMA))
        )
        return cls.fit(spark.createDataFrame(pa.Table.from_struct_array(rows)))

    def find(self, documents_df: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add a ``pii_spans`` column with the PII in the full ``text``, sorted by start and then by ``KINDS`` order.

        A non-strict span needs a probability of at least ``threshold``. It may overlap or contain a strict span, but
        is never fully covered by strict spans and never overlaps another non-strict span. Ties are broken in favour
        of the longer span, then the earlier one.

        Rows are processed independently, so duplicate rows and nulls in other columns have no effect. A null or empty
        text has no spans.
        """
        spans_type = to_arrow_type(DataType.fromDDL(_SPANS_SCHEMA))

        @arrow_udf(_SPANS_SCHEMA)
        def find_spans(texts: pa.Array) -> pa.Array:
            batches = split_text_batches(
                [pa.record_batch({"text": texts})], _BATCH_BYTES
            )
            spans_by_batch = (
                self.spans_of(batch["text"].to_pylist(), threshold) for batch in batches
            )
            return pa.array(
                [spans for batch_spans in spans_by_batch for spans in batch_spans],
                spans_type,
            )

        return documents_df.withColumn("pii_spans", find_spans(make_valid_utf8("text")))

    def redact(
        self, documents_df: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Run ``find`` and replace each span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

        Overlapping spans are merged and use the first span's placeholder. Null texts and texts without spans are
        left unchanged.
        """

        @arrow_udf("string")
        def redact_texts(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
            pairs = zip(texts, span_lists)
            return pa.array(
                (
                    _redact_spans(text.as_py() or "", spans.as_py())
                    for text, spans in pairs
                ),
                pa.string(),
            )

        masked_col = unique_column_name(documents_df, "masked")
        has_spans = size("pii_spans") > 0
        spans_df = self.find(documents_df, threshold)
        spans_df = spans_df.withColumn(
            masked_col,
            redact_texts(when(has_spans, make_valid_utf8("text")), "pii_spans"),
        )
        return spans_df.withColumn(
            "text", when(has_spans, col(masked_col)).otherwise(col("text"))
        ).drop(masked_col)

    def accuracy(self, labelled_df: DataFrame) -> DataFrame:
        """Compute precision and recall of ``find`` on ``LABELLED_SCHEMA`` rows, per kind and ``THRESHOLDS`` value.

        ``n_true`` counts labelled spans, ``n_found`` predicted spans, and ``n_right`` true positives (same kind, start
        and end). ``precision`` and ``recall`` are null when their denominator is zero, and kinds with no candidates
        or labels are omitted. Rows with a null in either column are dropped; duplicate rows are counted each time.
        Spans are selected by descending probability, so one pass at threshold 0 gives the results for all thresholds.
        """
        predictions_df = self.find(
            labelled_df.select("text", "spans").dropna(), threshold=0.0
        )
        span_arrays_df = predictions_df.selectExpr(
            "array_distinct(transform(array_compact(spans), s -> (s.kind, bigint(s.start), bigint(s.end)))) AS truth",
            "transform(pii_spans, s -> (s.kind, bigint(s.start), bigint(s.end))) AS found",
            "transform(pii_spans, s -> if(s.strict, 1, s.probability)) AS chances",
        )
        outcomes_df = span_arrays_df.selectExpr(
            """inline(concat(
                transform(found, (s, n) -> (s.kind, array_contains(truth, s) AS is_true, chances[n] AS chance)),
                transform(array_except(truth, found), s -> (s.kind, true AS is_true, -1d AS chance))))"""
        )
        n_thresholds_met = size(
            F.filter(
                lit(list(THRESHOLDS)), lambda threshold: threshold <= col("chance")
            )
        )
        counts_df = outcomes_df.groupBy(
            "kind", "is_true", n_thresholds_met.alias("n_met")
        ).count()
        is_true = col("is_true")
        is_found = col("number") < col("n_met")
        conditions = {
            "n_true": is_true,
            "n_found": is_found,
            "n_right": is_true & is_found,
        }
        return (
            counts_df.select(
                "*", posexplode(lit(list(THRESHOLDS))).alias("number", "threshold")
            )
            .groupBy("kind", "threshold")
            .agg(
                *(
                    F.sum(col("count") * condition.cast("int")).alias(name)
                    for name, condition in conditions.items()
                )
            )
            .withColumns(
                {
                    "precision": try_divide("n_right", "n_found"),
                    "recall": try_divide("n_right", "n_true"),
                }
            )
        )

    def threshold_for(self, labelled_df: DataFrame, recall: float) -> float:
        """Return the highest value in ``THRESHOLDS`` that achieves the target ``recall`` for every labelled kind."""
        min_recall_df = (
            self.accuracy(labelled_df)
            .groupBy("threshold")
            .agg(F.min("recall").alias("recall"))
        )
        threshold = (
            min_recall_df.where(col("recall") >= recall)
            .agg(F.max("threshold"))
            .first()[0]
        )
        if threshold is None:
            raise ValueError(
                f"these labels show no threshold with a recall of {recall} for every kind"
            )
        return threshold

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the detector as a new table. No training text is stored."""
        save_arrays(spark, path, vars(self.trees) | {"calibration": self.calibration})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PiiDetector":
        """Load a detector written by ``save``."""
        arrays = load_arrays(spark, path)
        calibration = arrays.pop("calibration")
        return cls(BoostedTrees(**arrays), calibration)

    def spans_of(
        self, texts: Sequence[str | None], threshold: float = THRESHOLD
    ) -> list[list[Span]]:
        """Return the PII spans for each text in a batch. Candidates are scored in chunks to bound memory use."""
        accepted_spans = [[] for _ in texts]
        candidates = (
            (row, candidate)
            for row, text in enumerate(texts)
            for candidate in find_candidates(text or "")
        )
        while chunk := list(islice(candidates, _CANDIDATE_BATCH_SIZE)):
            features = np.array(
                [
                    list(extract_features(texts[row], candidate).values())
                    for row, candidate in chunk
                ],
                float,
            )
            slopes, intercepts = self.calibration[
                [KINDS.index(candidate.kind) for _, candidate in chunk]
            ].T
            probs = probability(slopes * self.trees.log_odds(features) + intercepts)
            for (row, candidate), prob in zip(chunk, probs.tolist()):
                if candidate.strict or prob >= threshold:
                    accepted_spans[row].append(Span(*candidate, prob))
        return [_select_spans(spans) for spans in accepted_spans]


def _label_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def build_examples(text: str, spans: list[dict | None], key: int) -> Iterator[dict]:
        true_spans = {
            (span["kind"], span["start"], span["end"]) for span in spans if span
        }
        for idx, candidate in enumerate(find_candidates(text)):
            features = [
                float(value) for value in extract_features(text, candidate).values()
            ]
            yield {
                "key": key,
                "number": idx,
                "is_true": candidate[:3] in true_spans,
                "features": features,
            }

    rows = (
        row
        for batch in split_text_batches(batches, _BATCH_BYTES)
        for row in batch.to_pylist()
    )
    examples = (example for row in rows for example in build_examples(**row))
    while chunk := list(islice(examples, _CANDIDATE_BATCH_SIZE)):
        yield pa.RecordBatch.from_pylist(chunk)


def _select_spans(spans: list[Span]) -> list[Span]:
    """Keep all strict spans, then add non-overlapping loose spans that extend coverage, by descending probability."""
    uncovered, strict, loose = range(3)
    selected = []
    coverage = bytearray(max((span.end for span in spans), default=0))
    for span in sorted(
        spans, key=lambda s: (not s.strict, -s.probability, s.start - s.end, s.start)
    ):
        span_coverage = coverage[span.start : span.end]
        if span.strict or (uncovered in span_coverage and loose not in span_coverage):
            coverage[span.start : span.end] = bytes(
                [strict if span.strict else loose]
            ) * len(span_coverage)
            selected.append(span)
    return sorted(selected, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def _redact_spans(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join(parts) + text[cursor:]
