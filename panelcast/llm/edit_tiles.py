"""Tiled search for word pairs at edit distance 1 (one inserted, deleted or substituted code point).

Two distinct words are *neighbours* if and only if their common prefix and suffix lengths sum to at least the longer
word's length minus one. A *tile* computes both lengths for all pairs from two blocks of words, using padded matrices
of code points.

Only blocks that can contain neighbours are compared. An edit falls in some *window* of the longer word's positions,
and the two words match before and after that window. The text outside a window therefore serves as the blocking key,
starting with each half of the word as a window. Windows of oversized groups are halved repeatedly, which bounds group
size even if a third of all words share a stem. In the worst case, halving stops at a single position, where a group
has at most one word per letter.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    inline,
    left,
    lit,
    right,
    shiftright,
    size,
    sort_array,
    struct,
    xxhash64,
)

from panelcast.llm.arrays import lengths_to_offsets
from panelcast.llm.tables import stored
from panelcast.operators.lookup import Lookup

GROUP_WORDS = 1024
# Maximum number of code point comparisons per tile.
TILE_CELLS = 1 << 18

# Sentinel value outside the Unicode code point range.
_PADDING = 0x110000
_GROUP = ["length", "start", "stop", "outside"]


def find_near_words(vocabulary: DataFrame, group_words: int = GROUP_WORDS) -> DataFrame:
    """Return the neighbour count (``n_near``) and most frequent neighbour (``best``, ``best_n``) for each word.

    ``vocabulary`` must have distinct, non-empty words in ``word`` and their counts in ``n``. It is scanned several
    times. Words without neighbours are omitted, and ties are broken by code point order. Pairs are aggregated within
    each tile and never materialized as rows.
    """
    members = sort_array(collect_list(struct((-col("n")).alias("rank"), "word")))
    groups = _build_bounded_groups(vocabulary, group_words).groupBy(*_GROUP)
    groups = groups.agg(
        members.alias("members"), F.max(F.length("word")).alias("longest")
    )
    candidate_groups = groups.filter(
        (size("members") > 1) & (col("longest") == col("length"))
    )
    matches = candidate_groups.select("length", "start", "stop", "members").mapInArrow(
        _compare_groups,
        "word string, n_near bigint, best struct<rank bigint, word string>",
    )
    totals = matches.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min("best").alias("best")
    )
    return totals.select(
        "word",
        "n_near",
        col("best.word").alias("best"),
        (-col("best.rank")).alias("best_n"),
    )


def _build_bounded_groups(vocabulary: DataFrame, group_words: int) -> DataFrame:
    """Assign each word to groups whose windows cover all positions, as both the longer and the shorter word."""
    lengths = explode(array(F.length("word"), F.length("word") + 1)).alias("length")
    pending = vocabulary.select("word", "n", lengths).withColumns(
        {"start": lit(0), "stop": col("length")}
    )
    completed = []
    while True:
        entries = _halve_windows(pending)
        group_sizes = (
            entries.filter(col("stop") - col("start") > 1).groupBy(*_GROUP).count()
        )
        oversized = Lookup.of(
            group_sizes.filter(col("count") > group_words).drop("count")
        )
        if not oversized.count("outside"):
            return reduce(DataFrame.unionByName, completed, entries)
        completed.append(oversized.attach(entries, _GROUP, "left_anti"))
        pending = stored(
            oversized.attach(entries, _GROUP, "left_semi"), "crowded-words"
        )


def _halve_windows(entries: DataFrame) -> DataFrame:
    midpoint = shiftright(col("start") + col("stop"), 1)
    halves = array(
        struct("start", midpoint.alias("stop")), struct(midpoint.alias("start"), "stop")
    )
    halved = entries.select("word", "n", "length", inline(halves)).filter(
        col("start") < col("stop")
    )
    # Hash collisions are harmless: they only merge two groups into the same tiles.
    blocking_key = xxhash64(
        left("word", "start"), right("word", col("length") - col("stop"))
    )
    return halved.withColumn("outside", blocking_key)


def _compare_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = batch["members"].flatten()
        offsets = lengths_to_offsets(
            batch["members"].value_lengths().to_numpy()
        ).tolist()
        words = members.field("word")
        n_near, best = np.zeros((2, len(members)), np.int64)
        windows = zip(
            *(batch[name].to_pylist() for name in ("length", "start", "stop"))
        )
        for start, stop, window in zip(offsets, offsets[1:], windows):
            n_near[start:stop], first_near = _compare_group(
                words[start:stop].to_pylist(), *window
            )
            best[start:stop] = start + first_near
        matched = np.flatnonzero(n_near)
        yield pa.record_batch(
            {
                "word": words.take(matched),
                "n_near": n_near[matched],
                "best": members.take(best[matched]),
            }
        )


def _compare_group(
    words: list[str], length: int, start: int, stop: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's neighbour count within the group and the index of its first neighbour.

    A pair is counted only in the group whose ``length`` matches the longer word and whose window contains the first
    mismatch. Exactly one group qualifies, even when a letter is inserted into a run of identical letters.
    """
    forward = _to_padded_code_points(words, length)
    backward = _to_padded_code_points([word[::-1] for word in words], length)
    is_full_length = forward[:, -1] != _PADDING
    n_near = np.zeros(len(words), np.int64)
    first_near = np.full(len(words), len(words))
    block_size = max(math.isqrt(TILE_CELLS // length), 1)
    blocks = [
        slice(offset, offset + block_size)
        for offset in range(0, len(words), block_size)
    ]
    for rows, columns in combinations_with_replacement(blocks, 2):
        prefix_len, suffix_len = (
            (matrix[rows, None] != matrix[columns]).argmax(axis=2)
            for matrix in (forward, backward)
        )
        is_near = (prefix_len + suffix_len >= length - 1) & (
            is_full_length[rows, None] | is_full_length[columns]
        )
        is_near &= (start <= prefix_len) & (prefix_len < stop)
        if rows == columns:
            np.fill_diagonal(is_near, False)
        for block, other_block, tile in [(rows, columns, is_near)] + [
            (columns, rows, is_near.T)
        ] * (rows != columns):
            counts = tile.sum(axis=1)
            n_near[block] += counts
            np.minimum(
                first_near[block],
                other_block.start + tile.argmax(axis=1),
                out=first_near[block],
                where=counts > 0,
            )
    return n_near, first_near


def _to_padded_code_points(words: list[str], length: int) -> np.ndarray:
    """Encode each word as a padded row of code points. Words must have ``length`` or ``length - 1`` code points."""
    code_points = np.array(words, f"<U{length}").view("<u4").reshape(len(words), length)
    code_points[[len(word) < length for word in words], -1] = _PADDING
    return code_points
