"""Character-level language models with interpolated Kneser-Ney smoothing.

    P(c | context) = weight(context + c) + backoff(context) * P(c | context without its first character)

A weight is the n-gram's discounted count divided by its context's total; the backoff is the remaining probability mass.
Highest-order n-grams use raw counts; lower orders use continuation counts (distinct preceding characters).
Spark computes the weights from all training text. Each model then stores them in arrays sorted by hash.

Text is normalized to lowercase Unicode letters and marks, with a single space after each run of them.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, left, lpad, substring

from panelcast.llm.arrays import (
    GOLDEN_GAMMA,
    filter_row_values,
    lengths_to_offsets,
    split_text_batches,
)
from panelcast.llm.tables import stored
from panelcast.operators.lookup import Lookup

CHARACTERS_AT_ONCE = 1_200_000

# Approximate number of Unicode letters. The shortest context backs off to a uniform distribution over these.
ALPHABET_SIZE = 1 << 17

_SPACE = ord(" ")
# Start-of-text padding symbol. It is only used as context and is never predicted.
_START = ord("^")


def _normalize_char(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _SPACE
    )


class EncodedTexts:
    """A batch of texts encoded as one array of code points, each left-padded with ``order - 1`` start symbols."""

    def __init__(self, texts: Sequence[str | None], order: int):
        texts = [(text or "") + " " for text in texts]
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        char_map = np.zeros(code_points.max() + 1, np.uint32)
        char_map[code_points] = 1
        distinct_code_points = np.flatnonzero(char_map)
        char_map[distinct_code_points] = [
            _normalize_char(chr(code_point)) for code_point in distinct_code_points
        ]
        code_points = char_map[code_points]
        keep_mask = code_points != _SPACE
        keep_mask[1:] |= keep_mask[:-1].copy()
        code_points, offsets = filter_row_values(
            code_points,
            lengths_to_offsets(np.fromiter(map(len, texts), np.int64)),
            keep_mask,
        )

        self.lengths = np.diff(offsets)
        self._order = order
        self._points = np.insert(
            code_points, np.repeat(offsets[:-1], order - 1), _START
        )
        self._ends = np.cumsum(self.lengths + order - 1)

    def chunks(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the distinct n-grams, each position's n-gram index and the text offsets for each bounded-size chunk."""
        for start in range(self._order - 1, len(self._points), CHARACTERS_AT_ONCE):
            ngrams = sliding_window_view(
                self._points[start - self._order + 1 : start + CHARACTERS_AT_ONCE],
                self._order,
            )
            encoded = pa.array(_hash_ngrams(ngrams)).dictionary_encode()
            codes = encoded.indices.to_numpy().astype(np.intp)
            position_by_code = np.empty(len(encoded.dictionary), np.intp)
            position_by_code[codes] = np.arange(len(codes))
            yield ngrams[position_by_code], codes, np.append(
                0, np.clip(self._ends - start, 0, len(codes))
            )


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Hash each row of code points. Leading zeros do not affect the hash, so shorter n-grams can be left-padded."""
    hashes = np.zeros(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes += column
        hashes *= GOLDEN_GAMMA
    return hashes


def count_ngrams(texts: DataFrame, group_cols: Sequence[str], order: int) -> DataFrame:
    """Return the ``count`` of every ``gram`` of ``order`` characters in ``text``, grouped by ``group_cols``."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(group_cols)).append_column(
                "row", pa.array(np.arange(len(batch)))
            )
            for rows in indexed_keys.group_by(group_cols, use_threads=False).aggregate(
                [("row", "list")]
            )["row_list"]:
                for sub_batch in split_text_batches(
                    [batch.take(rows.values)], CHARACTERS_AT_ONCE
                ):
                    for ngrams, codes, _ in EncodedTexts(
                        sub_batch["text"].to_pylist(), order
                    ).chunks():
                        count_batch = sub_batch.select(group_cols).take(
                            np.zeros(len(ngrams), np.intp)
                        )
                        count_batch = count_batch.append_column(
                            "gram", pa.array(ngrams.view(f"<U{order}").ravel())
                        )
                        count_batch = count_batch.append_column(
                            "count", pa.array(np.bincount(codes))
                        )
                        yield count_batch.filter(ngrams[:, -1] != _START)

    key_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in texts.select(*group_cols).dtypes
    )
    partial_counts = texts.select(*group_cols, "text").mapInArrow(
        count_batches, f"{key_schema}, gram string, count bigint"
    )
    return partial_counts.groupBy(*group_cols, "gram").agg(
        F.sum("count").alias("count")
    )


def fit_models(counts: DataFrame, order: int) -> dict[str, "CharacterModel"]:
    """Fit one model per ``lang``. ``counts`` has one row per language and n-gram, taken from a bounded sample."""
    weights = _compute_ngram_weights(counts, order)
    table = (
        weights.select("lang", lpad("gram", order, "\0").alias("gram"), "weight")
        .toArrow()
        .sort_by("gram")
    )
    languages = sorted(pc.unique(table["lang"]).to_pylist())
    return {
        lang: CharacterModel.of(table.filter(pc.field("lang") == lang), order)
        for lang in languages
    }


def _compute_ngram_weights(counts: DataFrame, order: int) -> DataFrame:
    levels = [counts.select("lang", "gram", "count")]
    for length in range(order - 1, 0, -1):
        by_suffix = levels[-1].groupBy(
            "lang", substring("gram", 2, length).alias("gram")
        )
        levels.append(by_suffix.agg(count("*").alias("count")))
    ngrams = stored(
        reduce(DataFrame.union, levels).withColumn("length", F.length("gram")), "ngrams"
    )

    # Standard discount estimate from the n-grams seen once and twice, with add-one smoothing to keep it in (0, 1).
    n_once, n_twice = (count_if(col("count") == n) + 1 for n in (1, 2))
    discounts = ngrams.groupBy("lang", "length").agg(
        (n_once / (n_once + 2 * n_twice)).alias("discount")
    )
    # Window partitions are bounded: a context has at most one row per letter of the alphabet.
    context_window = Window.partitionBy("lang", left("gram", col("length") - 1))
    return (
        Lookup.of(discounts)
        .attach(ngrams, ["lang", "length"])
        .select(
            "lang",
            "gram",
            (
                (col("count") - col("discount")) / F.sum("count").over(context_window)
            ).alias("weight"),
        )
    )


@dataclass(frozen=True)
class CharacterModel:
    """The model for one language: sorted n-gram and context hashes, with parallel arrays of weights and backoffs."""

    grams: np.ndarray
    weights: np.ndarray
    contexts: np.ndarray
    backoffs: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, order: int) -> "CharacterModel":
        """Build a model from a table of ``weight`` and ``gram`` (left-padded with NUL to ``order`` characters)."""
        code_points = np.frombuffer(
            "".join(table["gram"].to_pylist()).encode("utf-32-le"), "<u4"
        ).reshape(-1, order)
        ngram_hashes = _hash_ngrams(code_points)
        weights = table["weight"].to_numpy()
        contexts, context_indices = np.unique(
            _hash_ngrams(code_points[:, :-1]), return_inverse=True
        )
        backoffs = np.maximum(
            1 - np.bincount(context_indices, weights), np.finfo(float).eps
        )
        sort_order = ngram_hashes.argsort()
        return cls(ngram_hashes[sort_order], weights[sort_order], contexts, backoffs)

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each row's last code point given the preceding ones."""
        probability = np.full(len(ngrams), 1 / ALPHABET_SIZE)
        for start in reversed(range(ngrams.shape[1])):
            probability *= _look_up(
                self.contexts, self.backoffs, _hash_ngrams(ngrams[:, start:-1]), 1.0
            )
            probability += _look_up(
                self.grams, self.weights, _hash_ngrams(ngrams[:, start:]), 0.0
            )
        return probability


def _look_up(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: float
) -> np.ndarray:
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], default)


def cross_entropies(
    encoded_texts: EncodedTexts, models: Sequence[CharacterModel]
) -> np.ndarray:
    """Return bits per character, with one row per text and one column per model. Texts with no characters score 0."""
    bits = np.zeros((len(encoded_texts.lengths), len(models)))
    for ngrams, codes, offsets in encoded_texts.chunks():
        text_indices = np.flatnonzero(np.diff(offsets))
        for model_index, model in enumerate(models):
            neg_log_probs = np.where(
                ngrams[:, -1] == _START, 0, -np.log2(model.probabilities(ngrams))
            )
            bits[text_indices, model_index] += np.add.reduceat(
                neg_log_probs[codes], offsets[text_indices]
            )
    return bits / np.maximum(encoded_texts.lengths, 1)[:, None]
