"""Detection and removal of training documents that contain benchmark passages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    greatest,
    lit,
    sha2,
    size,
    sort_array,
)

from panelcast.llm.positional_index import (
    Phrases,
    build_index,
    indexed_documents,
    find_matching_passages,
)
from panelcast.llm.tables import (
    document_key,
    materialize_result,
    unique_column_name,
    stored,
)

WINDOW_WORDS = 10


def contamination_report(
    documents: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Report each document's overlap with the benchmark, based on matches of ``ngram_size`` consecutive words.

    The columns are ``doc_id``, ``n_words``, ``n_hit`` (words covered by any match), ``n_items`` (items matched),
    ``items_sha256`` (hash of their ids, sorted as strings and comma-joined), ``contaminated`` and ``item_ids``.
    Matching follows ``positional_index.search``, so a positive ``slop`` also matches passages with inserted words.

    Null text has zero words. Items with the same id count once. An item with a null id still marks documents as
    contaminated, but is neither listed nor counted.
    """

    def build_report() -> DataFrame:
        index = stored(build_index(documents), "index")
        phrases = Phrases.of(benchmark, ngram_size)
        hits = stored(
            _summarize_passages(find_matching_passages(index, phrases, slop)), "hits"
        )
        # Collect item ids once per distinct combination of item sets rather than once per document.
        combinations = (
            hits.select("item_sets")
            .distinct()
            .withColumn("item_set", explode("item_sets"))
        )
        sorted_ids = sort_array(collect_set(col("item_id").cast("string"))).alias(
            "item_ids"
        )
        items = stored(
            combinations.join(phrases.members, "item_set")
            .groupBy("item_sets")
            .agg(sorted_ids),
            "items",
        )
        per_document = indexed_documents(index).join(
            hits.join(items, "item_sets"), "document", "left"
        )
        n_hit = coalesce("n_hit", lit(0))
        item_ids = coalesce("item_ids", array())
        return per_document.select(
            "document.doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            size(item_ids).cast("bigint").alias("n_items"),
            sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
            (n_hit > 0).alias("contaminated"),
            item_ids.alias("item_ids"),
        )

    return materialize_result(build_report, "contamination")


def _summarize_passages(passages: DataFrame) -> DataFrame:
    """Aggregate the matched item sets and covered word count per document, counting overlapping words once."""
    preceding = (
        Window.partitionBy("document")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_new_words = greatest(
        col("end") - greatest("start", F.max("end").over(preceding)), lit(0)
    )
    item_sets = sort_array(array_distinct(flatten(collect_set("item_sets"))))
    by_document = passages.withColumn("added", n_new_words).groupBy("document")
    return by_document.agg(F.sum("added").alias("n_hit"), item_sets.alias("item_sets"))


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Drop the documents that ``contamination_report`` would flag, preserving all columns."""

    def find_contaminated() -> DataFrame:
        index = stored(build_index(documents), "index")
        return (
            find_matching_passages(index, Phrases.of(benchmark, ngram_size), slop)
            .select("document")
            .distinct()
        )

    join_key = unique_column_name(documents, "document")
    return documents.join(
        materialize_result(find_contaminated, "contaminated").toDF(join_key),
        document_key() == col(join_key),
        "left_anti",
    )
