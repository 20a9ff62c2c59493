"""Tests for spelling variant detection. All misspellings in this module are synthetic."""

import random
import re
from collections import Counter
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from panelcast.llm import edit_tiles, jobs
from panelcast.llm.spelling import find_spelling_variants, extract_words
from tests.llm import brute_force
from tests.llm.corpora import make_documents, read_sample_texts, with_clashing_columns

DEFAULT_TABLES = ["sf0.01"]


def make_word_occurrences(spark, counts: dict):
    return spark.createDataFrame(
        pa.table({"word": pa.array(Counter(counts).elements(), pa.string())})
    )


def collect_by_word(df) -> dict:
    rows = df.collect()
    assert len(rows) == len({row.word for row in rows})
    return {row.word: row[1:] for row in rows}


def test_job_matches_brute_force(spark, source):
    tokens = (
        token
        for text in read_sample_texts(source).values()
        for token in re.findall("[A-Za-z\xc0-\xff]+", text or "")
    )
    counts = Counter(token.encode().lower().decode() for token in tokens)
    expected = brute_force.spelling_variants(
        {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}
    )
    assert collect_by_word(jobs.spelling_groups(spark, source)) == expected
    assert any(form for form, *_ in expected.values())


@pytest.mark.parametrize(
    ("group_words", "tile_cells"),
    [(1024, 50), (2, 1 << 18)],
    ids=["many tiles", "many groups"],
)
def test_dense_vocabulary_with_repeated_characters(
    spark, monkeypatch, group_words, tile_cells
):
    monkeypatch.setattr(edit_tiles, "TILE_CELLS", tile_cells)
    rng = random.Random(0)
    words = (
        "".join(letters)
        for length in range(1, 7)
        for letters in product("a\0\N{ROCKET}", repeat=length)
    )
    counts = {
        word: rng.choice([1, 1, 2, 4, 9, 20]) for word in words if rng.random() < 0.6
    }
    variants_df = find_spelling_variants(
        make_word_occurrences(spark, counts),
        min_length=1,
        min_count=1,
        ratio=2,
        group_words=group_words,
    )
    assert collect_by_word(variants_df) == brute_force.spelling_variants(
        counts, ratio=2
    )


def test_group_size_is_bounded_when_all_words_share_a_prefix(spark):
    words = [
        "international" + "".join(suffix) for suffix in product("abcdefgh", repeat=4)
    ]
    vocabulary_df = make_word_occurrences(spark, dict.fromkeys(words, 1)).withColumn(
        "n", lit(1)
    )
    group_sizes_df = (
        edit_tiles._build_bounded_groups(vocabulary_df, 100)
        .groupBy("length", "start", "stop", "outside")
        .count()
    )
    assert group_sizes_df.agg(F.max("count")).first()[0] <= 100


def test_tie_breaking_frequency_ratio_and_transitive_variants(spark):
    chain_counts = {"spelling"[:length]: 5 ** (length - 3) for length in range(3, 9)}
    counts = chain_counts | {
        "colour": 5,
        "colouz": 25,
        "colou\uffee": 25,
        "colou\N{ROCKET}": 25,
        "grey": 5,
        "gray": 24,
    }
    variants = collect_by_word(
        find_spelling_variants(
            make_word_occurrences(spark, counts), min_length=3, min_count=1
        )
    )
    assert variants["spe"] == ("spel", "spelling", 1, 1, 5)
    assert variants["colour"] == ("colouz", "colouz", 5, 3, 25)
    assert variants["grey"] == (None, "grey", 5, 1, None)
    assert variants == brute_force.spelling_variants(counts)


def test_edge_case_rows(spark):
    long_word = "x" * 300_000
    texts = [
        (1, None),
        (2, ""),
        (None, "ÉCOLES short Écoles"),
        (3, "éCOLES, 語"),
        (3, "éCOLES, 語"),
    ]
    texts += [(4, f"{long_word} {long_word}y " * 2)]
    words_df = extract_words(with_clashing_columns(make_documents(spark, texts)))
    words_df = words_df.union(
        spark.createDataFrame(
            [(5, None), (5, None), (5, ""), (5, "")], "doc_id bigint, word string"
        )
    )
    variants = collect_by_word(
        find_spelling_variants(
            with_clashing_columns(words_df), min_length=0, min_count=2
        )
    )
    assert variants == {
        word: (None, word, 2, 1, None)
        for word in ("Écoles", "écoles", long_word, f"{long_word}y")
    }


def test_empty_input(spark):
    variants_df = find_spelling_variants(extract_words(make_documents(spark, {})))
    assert (variants_df.columns, variants_df.collect()) == (
        ["word", "form", "root", "n", "n_near", "form_n"],
        [],
    )
