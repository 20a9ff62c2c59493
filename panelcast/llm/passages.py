"""Detection of exact duplicate passages that do not align with paragraph boundaries.

Paragraph-level matching misses a passage that is embedded in a longer paragraph or split across several short ones.
To catch these, each sliding window of words gets a single-band MinHash, its *anchor*: the minimum hash of the shorter
n-grams it contains. Adjacent windows usually share an anchor, so there are few distinct anchors. Only windows whose
anchor also occurs in another document are then compared in full.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode

from panelcast.llm.arrays import (
    distinct_in_rows,
    filter_row_values,
    isin_per_row,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    split_text_batches,
    to_list_array,
)
from panelcast.llm.tables import selective_join, stored, column_type
from panelcast.llm.words import Words

_BATCH_BYTES = 1 << 20


def full_windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index of every window of ``width`` words, and the per-text offsets into those windows."""
    counts = np.maximum(np.diff(words.offsets) - width + 1, 0)
    return concat_ranges(words.offsets[:-1], counts), lengths_to_offsets(counts)


def find_duplicate_windows(texts: DataFrame, width: int) -> DataFrame:
    """Return ``doc_id`` and the ``hashes`` of its ``width``-word windows that also occur in a document with a smaller id."""

    def extract_anchors(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        words = Words(batch["text"])
        starts, offsets = full_windows(words, width)
        window_anchors = _compute_anchors(words, width)[starts]
        return filter_row_values(
            window_anchors, offsets, run_start_mask(window_anchors, offsets)
        )

    def hash_candidate_windows(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        words = Words(batch["text"])
        starts, offsets = full_windows(words, width)
        has_shared_anchor = isin_per_row(
            _compute_anchors(words, width)[starts], offsets, batch["hashes"]
        )
        starts, offsets = filter_row_values(starts, offsets, has_shared_anchor)
        return words.hash_runs(starts, starts + width), offsets

    shared_anchors = stored(
        _collect_hashes_by_document(_find_shared_hashes(texts, extract_anchors)),
        "anchors",
    )
    shared_windows = _find_shared_hashes(
        selective_join(texts, shared_anchors, "doc_id"), hash_candidate_windows
    )
    return _collect_hashes_by_document(
        shared_windows.filter(col("doc_id") > col("first_id"))
    )


def _compute_anchors(words: Words, width: int) -> np.ndarray:
    """Compute the anchor of the window starting at each word, using a sliding minimum whose span doubles each step."""
    ngram_size = (width + 2) // 3
    starts = np.arange(max(len(words.starts) - ngram_size + 1, 0))
    min_hashes = words.hash_runs(starts, starts + ngram_size)
    span = 1
    n_ngrams = width - ngram_size + 1
    while span < n_ngrams:
        step = min(span, n_ngrams - span)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        span = span + step
    return min_hashes


def _find_shared_hashes(
    texts: DataFrame, hash_fn: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]
) -> DataFrame:
    """Return ``doc_id`` and ``hash`` for hashes found in multiple documents, with the smallest id as ``first_id``."""

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _BATCH_BYTES):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "hashes": to_list_array(*distinct_in_rows(*hash_fn(batch))),
                }
            )

    hashed_df = texts.mapInArrow(
        hash_texts, f"doc_id {column_type(texts, 'doc_id')}, hashes array<bigint>"
    )
    occurrences = stored(hashed_df, "hashes").select(
        "doc_id", explode("hashes").alias("hash")
    )
    doc_id_ranges = occurrences.groupBy("hash").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    return occurrences.join(
        stored(
            doc_id_ranges.filter("first_id < last_id").drop("last_id"), "shared-hashes"
        ),
        "hash",
    )


def _collect_hashes_by_document(occurrences: DataFrame) -> DataFrame:
    return occurrences.groupBy("doc_id").agg(collect_set("hash").alias("hashes"))
