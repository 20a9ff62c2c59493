import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, expr, lit

from panelcast.llm import jobs, kneser_ney
from panelcast.llm.language_id import LanguageIdentifier, filter_by_language
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    collect_by_id,
    make_documents,
    read_sample_rows,
    with_clashing_columns,
)

DEFAULT_TABLES = ["sf0.01"]

# Syllables for three synthetic languages. No model is ever trained for "cc".
SYLLABLES = {
    "aa": ["kan", "tor", "mil", "sep"],
    "bb": ["zu", "frö", "bla", "gei"],
    "cc": ["ost", "irk", "elb", "anz"],
}


def generate_text(lang: str, seed: int, n_words: int = 40) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def labelled(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string")


def reference_cross_entropy(training_texts: list[str], text: str, order: int) -> float:
    """Compute the cross-entropy of `text` using the recursive definition of interpolated Kneser-Ney."""

    def char_ngrams(document: str) -> list[str]:
        symbols = "^" * (order - 1) + "".join(
            word + " " for word in re.findall(r"[^\W\d_]+", document.lower())
        )
        return [
            symbols[start : start + order] for start in range(len(symbols) - order + 1)
        ]

    counts = {
        order: Counter(
            ngram for document in training_texts for ngram in char_ngrams(document)
        )
    }
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])

    def probability(ngram: str) -> float:
        if not ngram:
            return 1 / kneser_ney.ALPHABET_SIZE
        ngram_counts = counts[len(ngram)]
        n1, n2 = (list(ngram_counts.values()).count(n) + 1 for n in (1, 2))
        discount = n1 / (n1 + 2 * n2)
        context_counts = [
            n for other, n in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not context_counts:
            return probability(ngram[1:])
        return (
            max(ngram_counts[ngram] - discount, 0)
            + discount * len(context_counts) * probability(ngram[1:])
        ) / sum(context_counts)

    return np.mean([-math.log2(probability(ngram)) for ngram in char_ngrams(text)])


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (lang, generate_text(lang, seed))
        for lang in ("aa", "bb")
        for seed in range(200)
    ]
    rows += [(None, generate_text("cc", 0)), ("cc", None), ("cc", "123"), rows[0]]
    return LanguageIdentifier.fit(with_clashing_columns(labelled(spark, rows)))


def test_cross_entropy_matches_reference_across_chunk_boundaries(spark, monkeypatch):
    training_texts = ["The cat sat on the mat.", "That hat, that café!", "a"]
    texts = ["the rat sat", "  Café 12 über-cat", "x"]
    counts = kneser_ney.count_ngrams(
        labelled(spark, [("en", text) for text in training_texts]), ["lang"], 3
    )
    models = list(kneser_ney.fit_models(counts, 3).values())
    monkeypatch.setattr(kneser_ney, "CHARACTERS_AT_ONCE", 7)
    actual = kneser_ney.cross_entropies(kneser_ney.EncodedTexts(texts, 3), models)
    assert actual[:, 0] == pytest.approx(
        [reference_cross_entropy(training_texts, text, 3) for text in texts]
    )


def test_model_probabilities_sum_to_one(spark):
    counts = kneser_ney.count_ngrams(
        labelled(spark, [("aa", generate_text("aa", 0, 500))]), ["lang"], 3
    )
    model = kneser_ney.fit_models(counts, 3)["aa"]
    ngrams = np.array(
        [
            (ord("a"), ord("n"), code_point)
            for code_point in range(1, kneser_ney.ALPHABET_SIZE + 1)
        ],
        np.uint32,
    )
    assert model.probabilities(ngrams).sum() == pytest.approx(1)


def test_held_out_accuracy(spark, source, tmp_path):
    predictions = collect_by_id(
        jobs.language_predictions(spark, source),
        "held_out",
        "lang_pred",
        "score",
        "rejected",
    )
    rows = [
        (row["lang"], *predictions[row["doc_id"]])
        for row in read_sample_rows(source, "documents")
        if row["text"]
    ]
    assert (
        np.mean(
            [
                lang == lang_pred
                for lang, held_out, lang_pred, _, _ in rows
                if held_out and lang
            ]
        )
        > 0.98
    )
    assert np.mean([rejected for *_, rejected in rows]) < 0.01
    assert all(0 <= score <= 1 for _, _, score, _ in predictions.values())
    assert all(
        row[0] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in predictions.items()
    )

    documents_df = spark.read.parquet(f"{source}/documents.parquet")
    mislabelled_df = documents_df.withColumn(
        "lang", expr("if(crc32(string(doc_id)) % 3 = 1, 'xx', lang)")
    )
    mislabelled_df.write.parquet(f"{tmp_path}/documents.parquet")
    rerun_df = jobs.language_predictions(spark, str(tmp_path))
    assert (
        collect_by_id(rerun_df, "held_out", "lang_pred", "score", "rejected")
        == predictions
    )


@pytest.mark.parametrize(
    "learned", [("en", "fr"), ("de", "fr"), ("de", "en", "fr")], ids="+".join
)
def test_rejects_languages_excluded_from_training(spark, source, learned):
    documents_df = spark.read.parquet(f"{source}/documents.parquet")
    is_held_out = col("doc_id") % 2 == 1
    is_known = col("lang").isin(*learned)
    predictions_df = LanguageIdentifier.fit(
        documents_df.filter(is_known & ~is_held_out)
    ).transform(documents_df.filter(is_held_out | ~is_known))
    rejection_rates = dict(
        predictions_df.groupBy(is_known).agg(avg(col("rejected").cast("int"))).collect()
    )
    assert rejection_rates[False] >= 0.9 and rejection_rates[True] <= 0.01


def test_rejects_gibberish_with_small_training_set(spark, source, tmp_path):
    documents_df = spark.read.parquet(f"{source}/documents.parquet")
    LanguageIdentifier.fit(documents_df, max_texts=15).save(
        spark, str(tmp_path / "identifier")
    )
    input_df = documents_df.select("doc_id", "text").union(
        make_documents(spark, {-1: "qzxj wvkq jjxz " * 20})
    )
    rejected = collect_by_id(
        LanguageIdentifier.load(spark, str(tmp_path / "identifier")).transform(
            input_df
        ),
        "rejected",
    )
    assert rejected[-1] and sum(rejected.values()) < 0.03 * len(rejected)


def test_unknown_languages_and_edge_case_rows(spark, identifier):
    cases = [
        (1, generate_text("aa", 1000), "aa", False),
        (1, generate_text("aa", 1000), "aa", False),
        (None, generate_text("bb", 1000).upper(), "bb", False),
        (
            2,
            generate_text("aa", 1, 1000) + " " + generate_text("bb", 2, 600_000),
            "bb",
            False,
        ),
        (3, generate_text("cc", 1), None, True),
        (4, "これは知らない言葉です", None, True),
        (5, None, "und", True),
        (6, "", "und", True),
        (7, "12 + 3 \N{COMBINING ACUTE ACCENT}", "und", True),
    ]
    documents_df = with_clashing_columns(
        make_documents(spark, [case[:2] for case in cases])
    )
    rows = identifier.transform(documents_df).collect()
    for row, (_, _, lang, rejected) in zip(rows, cases, strict=True):
        assert row.lang_pred in ([lang] if lang else ["aa", "bb"])
        assert row.rejected == rejected == (row.score < 0.5)
    assert_clashing_columns_preserved(rows)

    scored_df = documents_df.withColumn("score", lit("own"))
    assert (
        filter_by_language(scored_df, identifier).collect() == scored_df.collect()[:4]
    )
    assert (
        filter_by_language(scored_df, identifier, ["aa"]).collect()
        == scored_df.collect()[:2]
    )


def test_breaks_ties_alphabetically(spark):
    tied_identifier = LanguageIdentifier.fit(
        labelled(spark, [("zz", "same text"), ("yy", "same text")])
    )
    assert collect_by_id(
        tied_identifier.transform(make_documents(spark, {1: "same"})),
        "lang_pred",
        "score",
    ) == {1: ("yy", 0.5)}


def test_empty_input(spark, identifier):
    assert identifier.transform(make_documents(spark, {})).collect() == []
    untrained = LanguageIdentifier.fit(labelled(spark, []))
    predictions_df = untrained.transform(make_documents(spark, {1: "text", 2: None}))
    assert collect_by_id(predictions_df, "lang_pred", "score", "rejected") == {
        1: ("und", 0, False),
        2: ("und", 0, True),
    }
