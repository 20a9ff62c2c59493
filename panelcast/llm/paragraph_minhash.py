"""Near-duplicate paragraph detection using MinHash LSH, exact verification and connected components.

Each line is a paragraph, identified by the hash of its words, so exact duplicates collapse into one item up front.
Items that collide in a band are verified by the exact Jaccard similarity of their shingles. Each connected component
of similar items is kept only in the document with the smallest id.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, collect_set, explode, first

from panelcast.llm.arrays import (
    distinct_in_rows,
    isin_per_row,
    mix64,
    lengths_to_row_indices,
    split_text_batches,
    to_list_array,
)
from panelcast.llm.components import with_component_min
from panelcast.llm.tables import selective_join, stored, column_type
from panelcast.llm.verification import (
    build_candidate_groups,
    exact_threshold,
    drop_singleton_buckets,
    find_spanning_edges,
)
from panelcast.llm.words import Words

_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class Banding:
    """MinHash LSH configuration with ``bands`` bands of ``rows`` hashes each."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, threshold: float, recall: float, max_hashes: int = 128) -> "Banding":
        """Return the most selective banding where a pair at ``threshold`` collides with probability at least ``recall``."""
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this similarity collide in at least one band."""
        return 1 - math.pow(1 - similarity**self.rows, self.bands)

    def buckets(self, shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Compute one LSH bucket per band for each set. Sets must be non-empty."""
        values = shingles.astype(np.uint32)
        multipliers = (
            mix64(np.arange(1, self.bands * self.rows + 1)).astype(np.uint32) | 1
        )
        buckets = np.empty((len(offsets) - 1, self.bands), np.uint64)
        for band, band_multipliers in enumerate(
            multipliers.reshape(self.bands, self.rows)
        ):
            bucket = np.full(len(buckets), band << 32, np.uint64)
            for multiplier in band_multipliers:
                bucket = mix64(
                    bucket + np.minimum.reduceat(values * multiplier, offsets[:-1])
                )
            buckets[:, band] = bucket
        return to_list_array(buckets.ravel(), np.arange(len(offsets)) * self.bands)


def find_long_paragraphs(
    words: Words, min_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and stop word indices of paragraphs with at least ``min_words`` words, and per-text offsets."""
    line_breaks = np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n"))
    boundaries = np.union1d(np.searchsorted(words.starts, line_breaks), words.offsets)
    long_indices = np.flatnonzero(np.diff(boundaries) >= min_words)
    return (
        boundaries[long_indices],
        boundaries[long_indices + 1],
        np.searchsorted(boundaries[long_indices], words.offsets),
    )


def find_duplicate_paragraphs(
    texts: DataFrame, min_words: int, threshold: float, width: int, recall: float
) -> DataFrame:
    """Return ``doc_id`` and the ``hashes`` of its paragraphs that transitively match one in a document with a smaller id."""
    occurrences = stored(
        _sketch(texts, min_words, width, Banding.tuned(threshold, recall)), "paragraphs"
    )
    by_item = occurrences.groupBy("item", "size")
    items = stored(
        by_item.agg(F.min("doc_id").alias("doc_id"), first("buckets").alias("buckets")),
        "items",
    )

    groups = build_candidate_groups(
        drop_singleton_buckets(
            items.select("item", "size", explode("buckets").alias("bucket"))
        )
    )
    candidates = items.join(groups.select("item").distinct(), "item")
    candidates_by_doc = stored(
        candidates.groupBy("doc_id").agg(collect_list("item").alias("items")), "wanted"
    )
    shingle_sets = stored(
        _build_shingle_sets(
            selective_join(texts, candidates_by_doc, "doc_id"), min_words, width
        ).dropDuplicates(["item"]),
        "sets",
    )
    edges = find_spanning_edges(groups, shingle_sets, exact_threshold(threshold))

    canonical_doc_ids = stored(
        with_component_min(items, edges, "doc_id").select("item", "least"), "keepers"
    )
    duplicates = occurrences.join(canonical_doc_ids, "item").filter(
        col("doc_id") > col("least")
    )
    return duplicates.groupBy("doc_id").agg(collect_set("item").alias("hashes"))


def _sketch(
    texts: DataFrame, min_words: int, width: int, banding: Banding
) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _BATCH_BYTES):
            words = Words(batch["text"])
            starts, stops, offsets = find_long_paragraphs(words, min_words)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(
                        lengths_to_row_indices(np.diff(offsets))
                    ),
                    "item": words.hash_runs(starts, stops).view(np.int64),
                    "size": stops - starts,
                    "buckets": banding.buckets(*words.shingles(starts, stops, width)),
                }
            )

    schema = f"doc_id {column_type(texts, 'doc_id')}, item bigint, size bigint, buckets array<bigint>"
    return texts.mapInArrow(sketch_batches, schema)


def _build_shingle_sets(texts: DataFrame, min_words: int, width: int) -> DataFrame:
    """Build the shingle set of each paragraph listed in the ``items`` column."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _BATCH_BYTES):
            words = Words(batch["text"])
            starts, stops, offsets = find_long_paragraphs(words, min_words)
            items = words.hash_runs(starts, stops).view(np.int64)
            is_candidate = isin_per_row(items, offsets, batch["items"])
            shingles = distinct_in_rows(
                *words.shingles(starts[is_candidate], stops[is_candidate], width)
            )
            yield pa.record_batch(
                {"item": items[is_candidate], "shingles": to_list_array(*shingles)}
            )

    return texts.mapInArrow(shingle_batches, "item bigint, shingles array<bigint>")
