"""A positional inverted index for exact phrase and proximity search over a corpus.

The corpus is indexed in *segments*, each holding a few megabytes of whole documents. An index row stores the
positions of one term in one segment, so posting lists stay bounded regardless of corpus size or term frequency, and
building the index needs no shuffle. A search reads only the posting lists of its query terms and intersects them per
segment, starting with the rarest term of each phrase.

A term is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Terms are stored verbatim
rather than hashed, so term matching is exact.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, broadcast, col, explode, lit, pmod, xxhash64

from panelcast.llm.arrays import (
    from_binary_array,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
    slice_by_budget,
    split_text_batches,
    to_binary_array,
)
from panelcast.llm.tables import document_key, stored, column_type
from panelcast.llm.words import NOT_ALPHANUMERIC, Words, sliding_windows

SEGMENT_BYTES = 4 << 20
PHRASES_PER_BLOCK = 1 << 19
CANDIDATE_BATCH_SIZE = 1 << 20

_GAP_TYPE = np.dtype("<u4")
_NO_TERM = -1

# Post-processes one segment's matches within the task. Matches identify their document by its ``row`` in the segment.
_ResultTransform = Callable[[pa.Table], pa.Table]


def build_index(
    documents_df: DataFrame, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Build the index as a table that can be persisted and searched repeatedly.

    Each ``segment`` has one row per ``term``, with its delta-encoded positions in ``gaps``, and one row per
    ``document``, with the position of its ``first`` word and its ``n_words``. Segment IDs are derived from the
    document keys, so an index of new documents can be appended to an existing one.
    """
    keyed_df = documents_df.select(document_key().alias("document"), "text")

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_id, batch in enumerate(
            split_text_batches(batches, segment_bytes),
            TaskContext.get().partitionId() << 32,
        ):
            segment_id = (
                xxhash.xxh3_64_intdigest(
                    repr(batch["document"].to_pylist()).encode(), seed=batch_id
                )
                >> 1
            )
            words = Words(batch["text"], NOT_ALPHANUMERIC)
            doc_metadata = {
                "document": batch["document"],
                "first": words.offsets[:-1],
                "n_words": np.diff(words.offsets),
            }
            rows = pa.concat_tables(
                [_build_postings(words), pa.table(doc_metadata)],
                promote_options="default",
            )
            yield from rows.add_column(
                0, "segment", pa.repeat(segment_id, len(rows))
            ).to_batches()

    schema = f"segment bigint, term binary, gaps binary, document {column_type(keyed_df, 'document')}"
    return keyed_df.mapInArrow(
        build_segments, f"{schema}, first bigint, n_words bigint"
    )


def _build_postings(words: Words) -> pa.Table:
    terms, term_ids = words.encode()
    positions = (
        np.sort(term_ids.astype(np.int64) << 32 | np.arange(len(term_ids))) & 0xFFFFFFFF
    )
    offsets = lengths_to_offsets(np.bincount(term_ids))
    gaps = np.diff(positions, prepend=0)
    gaps[offsets[:-1]] = positions[offsets[:-1]]
    return pa.table(
        {"term": terms, "gaps": to_binary_array(gaps.astype(_GAP_TYPE), offsets)}
    )


def indexed_documents(index_df: DataFrame) -> DataFrame:
    """Return one row per indexed input row, with its ID in ``document.doc_id``."""
    return index_df.filter(col("n_words").isNotNull()).select(
        "segment", "document", "first", "n_words"
    )


@dataclass(frozen=True)
class Phrases:
    """Query phrases, deduplicated across items.

    ``distinct`` holds each phrase's ``terms`` and its ``item_set``, an ID for the set of items containing the phrase.
    ``members`` maps each ``item_set`` to its ``item_id`` values.
    """

    width: int
    distinct: DataFrame
    members: DataFrame

    @classmethod
    def of(cls, items_df: DataFrame, width: int) -> "Phrases":
        """Extract all ``width``-word n-grams from ``text``. A shorter text yields one phrase, an empty text none."""

        def extract_phrases(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_text_batches(batches, SEGMENT_BYTES // width):
                words = Words(batch["text"], NOT_ALPHANUMERIC)
                vocabulary, term_ids = words.encode()
                starts, ends, offsets = sliding_windows(
                    words.offsets[:-1], words.offsets[1:], width
                )
                terms = vocabulary.take(term_ids[concat_ranges(starts, ends - starts)])
                phrases = pa.ListArray.from_arrays(
                    pa.array(lengths_to_offsets(ends - starts), pa.int32()), terms
                )
                yield pa.record_batch(
                    {
                        "item_id": batch["item_id"].take(
                            lengths_to_row_indices(np.diff(offsets))
                        ),
                        "terms": phrases,
                    }
                )

        schema = f"item_id {column_type(items_df, 'item_id')}, terms array<binary>"
        item_phrases_df = stored(
            items_df.select("item_id", "text")
            .mapInArrow(extract_phrases, schema)
            .distinct(),
            "item-phrases",
        )
        distinct_df = stored(
            item_phrases_df.groupBy("terms").agg(
                bit_xor(xxhash64("item_id")).alias("item_set")
            ),
            "phrases",
        )
        return cls(
            width,
            distinct_df,
            item_phrases_df.join(distinct_df, "terms")
            .select("item_set", "item_id")
            .distinct(),
        )


def search(
    index_df: DataFrame,
    items_df: DataFrame,
    width: int,
    slop: int = 0,
    block_phrases: int = PHRASES_PER_BLOCK,
) -> DataFrame:
    """Return every match of the ``Phrases`` in ``items_df``, once per item that contains the phrase.

    A phrase matches when its words appear in order with at most ``slop`` intervening words in total. Each row has
    ``document``, ``item_id``, the ``start`` and ``end`` word offsets within the document, and ``n_skipped``, which is
    0 for an exact match.
    """
    phrases = Phrases.of(items_df, width)
    schema = "item_set bigint, start bigint, end bigint, n_skipped bigint"
    matches = _search(
        index_df, phrases, slop, block_phrases, lambda table: table, schema
    )
    return matches.join(phrases.members, "item_set").select(
        "document", "item_id", "start", "end", "n_skipped"
    )


def find_matching_passages(
    index_df: DataFrame,
    phrases: Phrases,
    slop: int = 0,
    block_phrases: int = PHRASES_PER_BLOCK,
) -> DataFrame:
    """Return ``search`` matches with overlaps merged, as ``document``, ``start``, ``end`` and ``item_sets``.

    The row count does not grow with the length of a copied passage or the number of items that share it. Passages
    from different phrase blocks may still overlap.
    """
    return _search(
        index_df,
        phrases,
        slop,
        block_phrases,
        _merge_overlapping_matches,
        "start bigint, end bigint, item_sets array<bigint>",
    )


def _merge_overlapping_matches(matches: pa.Table) -> pa.Table:
    matches = matches.sort_by([("row", "ascending"), ("start", "ascending")])
    start, end = (
        matches["row"].to_numpy() << 32 | matches[name].to_numpy()
        for name in ("start", "end")
    )
    is_new_passage = start > np.maximum.accumulate(np.append(-1, end))[:-1]
    passages = matches.append_column(
        "passage", pa.array(np.cumsum(is_new_passage))
    ).group_by(["row", "passage"], False)
    merged = passages.aggregate(
        [("start", "min"), ("end", "max"), ("item_set", "distinct")]
    ).drop_columns("passage")
    return merged.rename_columns(
        {"start_min": "start", "end_max": "end", "item_set_distinct": "item_sets"}
    )


def _search(
    index_df: DataFrame,
    phrases: Phrases,
    slop: int,
    block_phrases: int,
    transform: _ResultTransform,
    schema: str,
) -> DataFrame:
    """Search bounded blocks of phrases sequentially, so only one block is collected and broadcast at a time.

    With multiple blocks, the index is first filtered in a single pass to the posting lists of the query terms.
    """
    n_blocks = phrases.distinct.count() // block_phrases + 1
    if n_blocks > 1:
        query_terms_df = phrases.distinct.select(
            explode("terms").alias("term")
        ).distinct()
        is_document = col("n_words").isNotNull()
        index_df = stored(
            index_df.filter(is_document).unionByName(
                index_df.join(query_terms_df, "term", "left_semi")
            ),
            "wanted-lists",
        )
    block_id = pmod(xxhash64("terms"), lit(n_blocks))
    blocks = (phrases.distinct.filter(block_id == i).toArrow() for i in range(n_blocks))
    return reduce(
        DataFrame.union,
        (
            _search_block(index_df, b, phrases.width, slop, transform, schema)
            for b in blocks
        ),
    )


def _search_block(
    index_df: DataFrame,
    block: pa.Table,
    width: int,
    slop: int,
    transform: _ResultTransform,
    schema: str,
) -> DataFrame:
    spark = index_df.sparkSession
    terms = block["terms"].combine_chunks()
    encoded = terms.flatten().dictionary_encode()
    padded_ids = np.full((len(terms), width), _NO_TERM, np.int32)
    padded_ids[np.arange(width) < terms.value_lengths().to_numpy()[:, None]] = (
        encoded.indices.to_numpy()
    )
    n_terms = len(encoded.dictionary)
    phrases_bc = spark.sparkContext.broadcast(
        (block["item_set"].to_numpy(), padded_ids)
    )
    vocabulary_df = spark.createDataFrame(
        pa.table({"term": encoded.dictionary, "code": np.arange(n_terms)})
    )
    postings_df = index_df.join(broadcast(vocabulary_df), "term").select(
        col("segment").alias("in_segment"), "code", "gaps"
    )

    def search_segment(posting_lists: pa.Table, doc_metadata: pa.Table) -> pa.Table:
        item_sets, term_ids = phrases_bc.value
        phrase_idx, start, end = _Segment.of(posting_lists, n_terms).find(
            term_ids, slop
        )
        doc_metadata = doc_metadata.sort_by(
            [("first", "ascending"), ("n_words", "ascending")]
        )
        doc_starts = doc_metadata["first"].to_numpy()
        doc_idx = np.searchsorted(doc_starts, start, "right") - 1
        matches = {
            "row": doc_idx,
            "item_set": item_sets[phrase_idx],
            "start": start - doc_starts[doc_idx],
            "end": end - doc_starts[doc_idx],
            "n_skipped": end - start - (term_ids[phrase_idx] != _NO_TERM).sum(axis=1),
        }
        result = transform(
            pa.table(matches).filter(
                matches["end"] <= doc_metadata["n_words"].to_numpy()[doc_idx]
            )
        )
        return result.append_column(
            "document", doc_metadata["document"].take(result["row"])
        ).drop_columns("row")

    segments = postings_df.groupBy("in_segment").cogroup(
        indexed_documents(index_df).groupBy("segment")
    )
    matches_df = stored(
        segments.applyInArrow(
            search_segment, f"document {column_type(index_df, 'document')}, {schema}"
        ),
        "matches",
    )
    phrases_bc.destroy()
    return matches_df


@dataclass(frozen=True)
class _Segment:
    """One segment's posting lists for the query terms, packed into a sorted array of ``term_id << 32 | position``."""

    postings: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, posting_lists: pa.Table, n_terms: int) -> "_Segment":
        posting_lists = posting_lists.sort_by("code")
        data, offsets = from_binary_array(posting_lists["gaps"].combine_chunks())
        offsets = offsets // _GAP_TYPE.itemsize
        term_ids = posting_lists["code"].to_numpy()
        prefix_sums = lengths_to_offsets(
            np.frombuffer(data, _GAP_TYPE).astype(np.int64)
        )
        postings = prefix_sums[1:] + np.repeat(
            (term_ids << 32) - prefix_sums[offsets[:-1]], np.diff(offsets)
        )
        postings = np.append(postings, n_terms << 32)
        return cls(postings, np.searchsorted(postings, np.arange(n_terms + 1) << 32))

    def find(self, phrases: np.ndarray, slop: int) -> np.ndarray:
        """Return a three-row array with the phrase index, start and end of every match."""
        # ``_NO_TERM`` (-1) indexes the appended count, so padding always sorts as the most frequent term.
        term_freqs = np.append(np.diff(self.offsets), len(self.postings)).astype(
            np.int32
        )[phrases]
        candidates = np.flatnonzero(term_freqs.min(axis=1) > 0)
        matches = [np.empty((3, 0), np.int64)]
        for chunk in slice_by_budget(
            term_freqs[candidates].min(axis=1) * (slop + 1), CANDIDATE_BATCH_SIZE
        ):
            chunk_indices = candidates[chunk]
            term_ids = phrases[chunk_indices].astype(np.int64)
            phrase_idx, start = self._intersect(
                term_ids, term_freqs[chunk_indices].argsort(axis=1), slop
            )
            phrase_idx, start, end = self._in_order(term_ids, phrase_idx, start, slop)
            matches.append(np.stack([chunk_indices[phrase_idx], start, end]))
        return np.hstack(matches)

    def _intersect(
        self, term_ids: np.ndarray, rarest_first: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase indices and starts where every term occurs at its offset or up to ``slop`` words later."""
        rarest_ids = term_ids[np.arange(len(term_ids)), rarest_first[:, 0]]
        counts = self.offsets[rarest_ids + 1] - self.offsets[rarest_ids]
        phrase_idx = lengths_to_row_indices(counts)
        start = (
            self.postings[concat_ranges(self.offsets[rarest_ids], counts)] & 0xFFFFFFFF
        ) - rarest_first[phrase_idx, 0]
        phrase_idx = np.repeat(phrase_idx, slop + 1)
        start = (start[:, None] - np.arange(slop + 1)).ravel()
        phrase_idx = phrase_idx[start >= 0]
        start = start[start >= 0]
        for term_offsets in rarest_first.T[1:]:
            offset = term_offsets[phrase_idx]
            term_id = term_ids[phrase_idx, offset]
            within_slop = (term_id == _NO_TERM) | (
                self._next_position(term_id, start + offset) <= start + offset + slop
            )
            phrase_idx = phrase_idx[within_slop]
            start = start[within_slop]
        return np.divmod(np.unique(phrase_idx << 32 | start), 1 << 32)

    def _in_order(
        self, term_ids: np.ndarray, phrase_idx: np.ndarray, start: np.ndarray, slop: int
    ) -> tuple[np.ndarray, ...]:
        """Scan the terms from left to right to verify their order and find the earliest end of each match."""
        end = start
        for offset, column in enumerate(term_ids.T):
            term_id = column[phrase_idx]
            end = np.where(
                term_id == _NO_TERM, end, self._next_position(term_id, end) + 1
            )
            within_slop = end - start <= offset + 1 + (slop if offset else 0)
            phrase_idx = phrase_idx[within_slop]
            start = start[within_slop]
            end = end[within_slop]
        return phrase_idx, start, end

    def _next_position(
        self, term_id: np.ndarray, min_position: np.ndarray
    ) -> np.ndarray:
        """Return each term's first position at or after ``min_position``, or a value far past the segment if none."""
        return self.postings[
            np.searchsorted(self.postings, (term_id << 32) + min_position)
        ] - (term_id << 32)
