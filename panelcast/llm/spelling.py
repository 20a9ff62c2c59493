"""Cluster spelling variants in a corpus by linking each word to a much more frequent word at edit distance 1."""

import string

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    translate,
    when,
)

from panelcast.llm.edit_tiles import GROUP_WORDS, find_near_words
from panelcast.llm.tables import materialize_result, stored

# Regex character class for the ASCII letters and the Latin-1 letter block.
LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"

MIN_LENGTH = 6
MIN_COUNT = 5
MIN_FREQUENCY_RATIO = 5


def extract_words(
    documents: DataFrame,
    min_length: int = MIN_LENGTH,
    letter_pattern: str = LETTER_PATTERN,
) -> DataFrame:
    """Return a ``doc_id``, ``word`` row for each maximal run of at least ``min_length`` letters in the full text.

    Only A to Z are lowercased. Null or empty texts produce no rows, and duplicate rows produce duplicate words.
    """
    matches = regexp_extract_all(
        "text", lit(f"{letter_pattern}{{{max(min_length, 1)},}}+"), 0
    )
    # lower() is much faster than translate() and gives the same result for ASCII-only words.
    translated = translate("word", string.ascii_uppercase, string.ascii_lowercase)
    lowercased = when(octet_length("word") == length("word"), lower("word")).otherwise(
        translated
    )
    return documents.select("doc_id", explode(matches).alias("word")).withColumn(
        "word", lowercased
    )


def find_spelling_variants(
    words: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    ratio: float = MIN_FREQUENCY_RATIO,
    group_words: int = GROUP_WORDS,
) -> DataFrame:
    """Return one row per distinct ``word`` with at least ``min_length`` code points and ``min_count`` occurrences.

    ``n`` is the word's frequency, and ``n_near`` counts the other qualifying words at Levenshtein distance 1 in code
    points. The most frequent of these (ties broken by code-point order) is the word's preferred ``form`` if its
    frequency ``form_n`` is at least ``ratio`` times ``n``. Otherwise both are null. Following ``form`` transitively
    leads to ``root``, which identifies the word's cluster; a word without a form is its own root.

    Null and empty words are ignored, as are other columns. ``group_words`` only affects how work is partitioned.
    """
    if ratio <= 1:
        raise ValueError(
            "the ratio must be above 1, or two words could be each other's form"
        )

    def build_variants() -> DataFrame:
        counts = words.groupBy("word").agg(
            count(when(length("word") >= max(min_length, 1), 1)).alias("n")
        )
        vocabulary = stored(counts.filter(col("n") >= max(min_count, 1)), "vocabulary")
        has_form = col("best_n") >= ratio * col("n")
        forms_df = vocabulary.join(
            find_near_words(vocabulary, group_words), "word", "left"
        ).select(
            "word",
            when(has_form, col("best")).alias("form"),
            "n",
            coalesce("n_near", lit(0)).alias("n_near"),
            when(has_form, col("best_n")).alias("form_n"),
        )
        forms_df = stored(forms_df, "forms")
        roots_df = forms_df.join(
            _resolve_roots(forms_df.select("word", col("form").alias("root")).dropna()),
            "word",
            "left",
        )
        return roots_df.select(
            "word",
            "form",
            coalesce("root", "word").alias("root"),
            "n",
            "n_near",
            "form_n",
        )

    return materialize_result(build_variants, "spelling-variants")


def _resolve_roots(edges: DataFrame) -> DataFrame:
    """Resolve each ``word`` to its final ``root`` by pointer jumping.

    Frequencies grow geometrically along a chain, so even the longest chain needs only a few iterations.
    """
    while True:
        two_hop_df = stored(
            edges.join(edges.toDF("root", "further"), "root", "left"), "roots"
        )
        if two_hop_df.dropna(subset="further").isEmpty():
            return edges
        edges = two_hop_df.select("word", coalesce("further", "root").alias("root"))
