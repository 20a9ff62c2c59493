"""Exact similarity self-join of documents on the Jaccard similarity of their word n-grams.

Each document is represented by its set of ``width``-word shingles, split on whitespace with ASCII letters lowercased.
A text with fewer words has a single shingle. A text with no words has an empty set, which matches nothing.

1. Documents with identical sets are collapsed into one equivalence *class*, so duplicates add no further cost.
2. A class is pruned if so many of its shingles are unique to it that it cannot reach the threshold.
3. The remaining classes get PartEnum signatures, and those that share a signature are compared exactly.

No step produces false negatives.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
)

from panelcast.llm.arrays import (
    distinct_in_rows,
    filter_row_values,
    from_list_array,
    slice_by_budget,
    split_text_batches,
    to_list_array,
)
from panelcast.llm.components import with_component_min
from panelcast.llm.partenum import SIGNATURE_SCHEMA, PartEnum
from panelcast.llm.tables import (
    document_key,
    selective_join,
    materialize_result,
    unique_column_name,
    stored,
    column_type,
)
from panelcast.llm.verification import (
    build_candidate_groups,
    exact_threshold,
    drop_singleton_buckets,
    verify_candidate_pairs,
    find_spanning_edges,
)
from panelcast.llm.words import Words

SHINGLE_WORDS = 5
THRESHOLD = 0.8

_BATCH_BYTES = 1 << 20
_BATCH_SHINGLES = 1 << 18


def similarity_components(
    documents: DataFrame, threshold: float = THRESHOLD, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``class_id``.

    ``component_id`` is the smallest id in the document's connected component, and ``class_id`` the smallest with the
    same shingle set. Documents with a null id are matched as usual; these columns are null only if no member has an id.
    """

    def build_components() -> DataFrame:
        return (
            _JaccardJoin(documents, threshold, width)
            .components()
            .select(
                "document.doc_id",
                col("size").alias("n_shingles"),
                col("component.doc_id").alias("component_id"),
                col("first.doc_id").alias("class_id"),
            )
        )

    return materialize_result(build_components, "similarity-components")


def find_similar_class_pairs(
    documents: DataFrame, threshold: float = THRESHOLD, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Return every similar pair of distinct shingle sets as ``left_id``, ``right_id`` and ``jaccard``.

    The ids are the ``class_id`` values from ``similarity_components``. Unlike that result, this one grows
    quadratically with the size of a near-duplicate group.
    """

    def build_pairs() -> DataFrame:
        join = _JaccardJoin(documents, threshold, width)
        pairs_df = verify_candidate_pairs(join.groups, join.sets, join.threshold)
        for side in ("left", "right"):
            pairs_df = pairs_df.join(
                join.classes.select("item", "first").toDF(side, f"{side}_key"), side
            )
        return pairs_df.select(
            least("left_key", "right_key")["doc_id"].alias("left_id"),
            greatest("left_key", "right_key")["doc_id"].alias("right_id"),
            (col("n_shared") / col("n_union")).alias("jaccard"),
        )

    return materialize_result(build_pairs, "similar-classes")


def drop_near_duplicates(
    documents: DataFrame, threshold: float = THRESHOLD, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep the document with the smallest id in each connected component, preserving all columns.

    Rows with the same id and text are deduplicated to a single row.
    """

    def find_duplicate_keys() -> DataFrame:
        components = _JaccardJoin(documents, threshold, width).components()
        return (
            components.filter(col("document") != col("component"))
            .select("document")
            .distinct()
        )

    key_col = unique_column_name(documents, "document")
    duplicates_df = materialize_result(find_duplicate_keys, "near-duplicates").toDF(
        key_col
    )
    # Cast to the stored key's exact type, including nullability, so the dedup and anti join share one shuffle.
    distinct_df = documents.withColumn(
        key_col, document_key().cast(column_type(duplicates_df, key_col))
    ).dropDuplicates([key_col])
    return distinct_df.join(duplicates_df, key_col, "left_anti").drop(key_col)


class _JaccardJoin:
    """The materialized intermediate tables for candidate verification. ``item`` is the numeric id of a class."""

    def __init__(self, documents: DataFrame, threshold: float, width: int):
        self.threshold = exact_threshold(threshold)
        texts = documents.select(document_key().alias("document"), "text")

        # Sampling 1.5 times the maximum allowed fraction of unique shingles is enough to prune most sets.
        self._sketches = stored(
            _build_shingle_sets(texts, width, share=min(1.5 * (1 - threshold), 1)),
            "sketches",
        )
        by_set = self._sketches.filter(col("size") > 0).groupBy("digest", "size")
        classes = by_set.agg(F.min("document").alias("first")).withColumn(
            "item", monotonically_increasing_id()
        )
        self.classes = stored(classes, "classes")

        representatives = self.classes.select(
            col("first").alias("document"), "item", "size"
        )
        sampled_sets = self._sketches.select("document", "shingles").join(
            representatives, "document"
        )
        candidates = stored(
            _prune_by_unique_shingles(
                representatives, sampled_sets, self.threshold
            ).drop("size"),
            "unsettled",
        )
        candidate_texts = (
            selective_join(texts, candidates, "document")
            .select("item", "text")
            .dropDuplicates(["item"])
        )
        full_sets = stored(_build_shingle_sets(candidate_texts, width), "shingles")
        self.sets = stored(
            _prune_by_unique_shingles(full_sets, full_sets, self.threshold), "sets"
        )
        self.groups = build_candidate_groups(
            _prefix_filter_signatures(self.sets, PartEnum(self.threshold))
        )

    def components(self) -> DataFrame:
        """Return each ``document`` with its set ``size`` and the smallest key in its class (``first``) and ``component``."""
        edges = find_spanning_edges(self.groups, self.sets, self.threshold)
        labels = stored(
            with_component_min(self.classes, edges, "first").select(
                "digest", "first", "least"
            ),
            "labels",
        )
        return self._sketches.join(labels, "digest", "left").select(
            "document",
            "size",
            coalesce("first", "document").alias("first"),
            coalesce("least", "document").alias("component"),
        )


def _build_shingle_sets(texts: DataFrame, width: int, share: float = 1) -> DataFrame:
    """Replace ``text`` with its set's ``size``, ``digest`` and the ``shingles`` in a fixed ``share`` of the hash space."""
    key_col = texts.columns[0]

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _BATCH_BYTES):
            words = Words(batch["text"])
            hashes, offsets = distinct_in_rows(
                *words.shingles(words.offsets[:-1], words.offsets[1:], width)
            )
            digests = [
                xxhash.xxh3_128_digest(hashes[start:stop])
                for start, stop in zip(offsets, offsets[1:])
            ]
            shingles = to_list_array(
                *filter_row_values(hashes, offsets, hashes < int(share * 2**64))
            )
            yield pa.record_batch(
                {
                    key_col: batch[key_col],
                    "size": np.diff(offsets),
                    "digest": digests,
                    "shingles": shingles,
                }
            )

    return texts.mapInArrow(
        shingle_batches,
        f"{key_col} {column_type(texts, key_col)}, size bigint, digest binary, shingles array<bigint>",
    )


def _prune_by_unique_shingles(
    items: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Drop items for which more than ``1 - threshold`` of the shingles appear in no other row of ``sets``."""
    by_shingle = sets.select("item", explode("shingles").alias("shingle")).groupBy(
        "shingle"
    )
    unique_shingles = by_shingle.agg(
        F.min("item").alias("item"), F.max("item").alias("last")
    ).filter("item = last")
    counts_df = items.join(
        unique_shingles.groupBy("item").agg(count("*").alias("n_private")),
        "item",
        "left",
    )
    max_overlap = col("size") - coalesce("n_private", lit(0))
    return counts_df.filter(
        max_overlap * threshold.denominator >= col("size") * threshold.numerator
    ).drop("n_private")


def _prefix_filter_signatures(sets: DataFrame, scheme: PartEnum) -> DataFrame:
    """Return each set's shared signatures as buckets, dropping the ``n_spare`` most frequent in each band.

    All sets rank signatures in the same global order, so the rarest signature that two similar sets share is kept
    by both.
    """

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_budget(batch["size"].to_numpy(), _BATCH_SHINGLES):
                yield scheme.signatures(
                    batch["item"][rows].to_numpy(),
                    *from_list_array(batch["shingles"][rows]),
                )

    signatures_df = stored(
        sets.select("item", "size", "shingles").mapInArrow(
            compute_signatures, SIGNATURE_SCHEMA
        ),
        "signatures",
    )
    entries = drop_singleton_buckets(
        signatures_df.withColumn("bucket", explode("signatures")).drop("signatures")
    )
    empty_cell_flag = col("bucket").bitwiseAND(1)
    frequency_window = Window.partitionBy("item", "band").orderBy(
        empty_cell_flag.desc(), desc("n_in_bucket"), "bucket"
    )
    ranked_df = entries.repartition("item").withColumn(
        "rank", row_number().over(frequency_window)
    )
    return ranked_df.filter(col("rank") > col("n_spare"))
