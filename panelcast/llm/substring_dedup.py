"""Substring deduplication: remove long paragraphs and passages that already appear in an earlier document."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, make_valid_utf8, size, when

from panelcast.llm.arrays import isin_per_row, split_text_batches
from panelcast.llm.paragraph_minhash import (
    find_long_paragraphs,
    find_duplicate_paragraphs,
)
from panelcast.llm.passages import full_windows, find_duplicate_windows
from panelcast.llm.tables import materialize_result, unique_column_name
from panelcast.llm.words import WHITE_SPACE, Words

MIN_WORDS = 51

_BATCH_BYTES = 1 << 20
_WHITE_SPACE_CHARS = WHITE_SPACE.decode()
_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_DEDUP_RESULT_TYPE = pa.struct(
    {"text": pa.string(), "counts": pa.list_(pa.int64()), "spans": pa.list_(_SPAN_TYPE)}
)
_COUNT_COLUMNS = ("n_removed_words", "n_paragraph_words", "n_passage_words")


def remove_duplicate_substrings(
    documents: DataFrame,
    min_words: int = MIN_WORDS,
    threshold: float = 0.8,
    shingle_size: int = 5,
    recall: float = 0.999,
) -> DataFrame:
    """Deduplicate ``text`` and add ``n_removed_words`` and ``removed_spans`` (code-point offsets in the original).

    A paragraph of at least ``min_words`` words is removed if it is transitively linked to a document with a smaller id
    by paragraphs with a Jaccard similarity of at least ``threshold``, on shingles of ``shingle_size`` words. A pair
    exactly at the threshold is detected with probability ``recall``, and more similar pairs with higher probability.
    Any sequence of ``min_words`` words that appears verbatim in a document with a smaller id is also removed, at any
    position. ``n_paragraph_words`` and ``n_passage_words`` count the words matched by each rule and often overlap.

    All rows are kept, and null texts and texts without duplicates are unchanged. Repetition within a single document
    is not removed. Rows with the same id are not deduplicated against each other. Rows with a null id have no
    ordering, so they are left unchanged and never cause removals from other rows.
    """
    texts = documents.select("doc_id", make_valid_utf8("text").alias("text")).dropna()
    duplicate_dfs = (
        materialize_result(
            lambda: find_duplicate_paragraphs(
                texts, min_words, threshold, shingle_size, recall
            ),
            "repeated-paragraphs",
        ),
        materialize_result(
            lambda: find_duplicate_windows(texts, min_words), "repeated-windows"
        ),
    )
    hash_cols = [
        unique_column_name(documents, kind) for kind in ("paragraphs", "windows")
    ]
    annotated_df = documents
    for name, hashes_df in zip(hash_cols, duplicate_dfs):
        annotated_df = annotated_df.join(
            hashes_df.toDF("doc_id", name), "doc_id", "left"
        )

    @arrow_udf(
        "text string, counts array<bigint>, spans array<struct<start bigint, end bigint>>"
    )
    def deduplicate_text(
        text: pa.Array, paragraphs: pa.Array, windows: pa.Array
    ) -> pa.Array:
        input_batch = pa.record_batch(
            {"text": text, "paragraphs": paragraphs, "windows": windows}
        )
        return pa.array(
            [
                row
                for batch in split_text_batches([input_batch], _BATCH_BYTES)
                for row in _deduplicate_batch(batch, min_words)
            ],
            _DEDUP_RESULT_TYPE,
        )

    result_col = unique_column_name(documents, "cut")
    has_duplicates = coalesce(*hash_cols).isNotNull()
    output_columns = {
        "text": when(
            size(col(result_col)["spans"]) > 0, col(result_col)["text"]
        ).otherwise(col("text")),
        **{name: col(result_col)["counts"][i] for i, name in enumerate(_COUNT_COLUMNS)},
        "removed_spans": col(result_col)["spans"],
    }
    annotated_df = annotated_df.withColumn(
        result_col,
        deduplicate_text(when(has_duplicates, make_valid_utf8("text")), *hash_cols),
    )
    return annotated_df.withColumns(output_columns).drop(result_col, *hash_cols)


def _deduplicate_batch(
    batch: pa.RecordBatch, min_words: int
) -> Iterator[tuple[str, list[int], list[tuple[int, int]]]]:
    """Yield the deduplicated text, the ``_COUNT_COLUMNS`` values and the removed spans for each row."""
    words = Words(batch["text"])
    rule_masks = _mark_duplicate_words(words, batch, min_words)
    is_removed = rule_masks[0] | rule_masks[1]
    for word_start, word_stop, byte_start, byte_stop in zip(
        words.offsets, words.offsets[1:], words.text_bounds, words.text_bounds[1:]
    ):
        if word_start == word_stop:
            yield "", [0] * len(_COUNT_COLUMNS), []
            continue
        transitions = word_start + np.flatnonzero(
            np.diff(is_removed[word_start:word_stop], prepend=False, append=False)
        )
        boundaries = [
            byte_start,
            *np.column_stack(
                [words.starts[transitions[::2]], words.ends[transitions[1::2] - 1]]
            ).ravel(),
            byte_stop,
        ]
        parts = [
            words.data[left:right].decode()
            for left, right in zip(boundaries, boundaries[1:])
        ]
        char_offsets = np.cumsum([len(part) for part in parts]).tolist()
        counts = [
            int(mask[word_start:word_stop].sum()) for mask in (is_removed, *rule_masks)
        ]
        yield _join_remaining_parts(parts[::2]), counts, list(
            zip(char_offsets[::2], char_offsets[1::2])
        )


def _mark_duplicate_words(
    words: Words, batch: pa.RecordBatch, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return two boolean masks: words in duplicate paragraphs, and words in duplicate passages."""

    def ranges_to_mask(range_starts: np.ndarray, range_stops: np.ndarray) -> np.ndarray:
        start_counts, stop_counts = (
            np.bincount(indices, minlength=len(words.starts) + 1)
            for indices in (range_starts, range_stops)
        )
        return np.cumsum(start_counts - stop_counts) > 0

    paragraph_starts, paragraph_stops, offsets = find_long_paragraphs(words, min_words)
    is_duplicate = isin_per_row(
        words.hash_runs(paragraph_starts, paragraph_stops), offsets, batch["paragraphs"]
    )
    window_starts, offsets = full_windows(words, min_words)
    window_starts = window_starts[
        isin_per_row(
            words.hash_runs(window_starts, window_starts + min_words),
            offsets,
            batch["windows"],
        )
    ]
    return ranges_to_mask(
        paragraph_starts[is_duplicate], paragraph_stops[is_duplicate]
    ), ranges_to_mask(window_starts, window_starts + min_words)


def _join_remaining_parts(parts: list[str]) -> str:
    """Join parts with a newline if the whitespace around the removed span contained one, otherwise with a space."""
    output = []
    for i, part in enumerate(parts):
        stripped = part.lstrip(_WHITE_SPACE_CHARS) if i else part
        if output and stripped:
            previous = parts[i - 1]
            whitespace = (
                previous[len(previous.rstrip(_WHITE_SPACE_CHARS)) :]
                + part[: len(part) - len(stripped)]
            )
            output.append("\n" if "\n" in whitespace else " ")
        if stripped := (
            stripped.rstrip(_WHITE_SPACE_CHARS) if i < len(parts) - 1 else stripped
        ):
            output.append(stripped)
    return "".join(output)
