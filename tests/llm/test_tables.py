import pytest
from pyspark.sql.functions import col, count_if

from panelcast.llm.tables import selective_join, bloom_prefilter

N_ROWS = 400_000


@pytest.mark.parametrize(
    ("one_in", "max_words", "share_let_through"),
    [(400, 1 << 22, 0.01), (4, 1 << 22, 0.01), (4, 7_000, 1 / 6), (4, 6_000, 1)],
    ids=["few keys", "many keys", "a full filter", "too many keys"],
)
def test_bloom_prefilter_keeps_all_matches_and_bounds_false_positives(
    spark, one_in, max_words, share_let_through
):
    texts_df = spark.range(N_ROWS).toDF("doc_id")
    is_match = col("doc_id") % one_in == 0
    filtered_df = bloom_prefilter(
        texts_df, texts_df.filter(is_match), "doc_id", max_words
    )
    n_matches, n_false_positives = filtered_df.agg(
        count_if(is_match), count_if(~is_match)
    ).first()
    assert n_matches == N_ROWS // one_in
    assert n_false_positives <= share_let_through * (N_ROWS - n_matches)
    assert (filtered_df is texts_df) == (share_let_through == 1)


def test_selective_join_has_inner_join_semantics(spark):
    texts_df = spark.createDataFrame(
        [(1, "a"), (1, "a"), (2, "b"), (None, "c")], "doc_id bigint, text string"
    )
    keys_df = spark.createDataFrame(
        [(1, 7), (3, 8), (None, 9)], "doc_id bigint, item int"
    )
    assert selective_join(texts_df, keys_df, "doc_id").collect() == [(1, "a", 7)] * 2
    assert selective_join(texts_df, keys_df.limit(0), "doc_id").collect() == []
